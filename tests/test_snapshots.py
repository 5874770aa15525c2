"""Versioned snapshots publish all tables at once, read back exactly and survive a stopped run."""

import tempfile

from wattline.sources import snapshots
from wattline.sources.tables import load_table


def test_publish_read_back_and_restart(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tables = {n: load_table(spark, n, data_dir) for n in ("bookings", "invoices")}
    root = tempfile.mkdtemp(prefix="snap-", dir="/tmp")
    first = {r.table_name: (r.version, r.row_count) for r in snapshots.write_snapshot(spark, tables, root).collect()}
    assert first == {n: (1, df.count()) for n, df in tables.items()}
    for name, df in tables.items():
        back = snapshots.read_published(spark, root, name)
        assert back.schema == df.schema
        assert sorted(back.collect()) == sorted(df.collect())
    # A run stopped after writing its data but before publishing leaves version 1 visible.
    tables["bookings"].limit(3).write.mode("overwrite").parquet(f"{root}/bookings/v=2")
    assert snapshots.latest_version(spark, root) == 1
    assert snapshots.read_published(spark, root, "bookings").count() == tables["bookings"].count()
    # Rerunning publishes version 2 once, with the full rows.
    again = {r.table_name: r.version for r in snapshots.write_snapshot(spark, tables, root).collect()}
    assert again == {"bookings": 2, "invoices": 2}
    assert snapshots.published_versions(spark, root) == [1, 2]
    assert snapshots.read_published(spark, root, "bookings").count() == tables["bookings"].count()
