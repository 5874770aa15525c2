"""Reference SQL for DuckDB, one ``<query>.sql`` file beside the jobs per query.

Each file reads the tables as views named after them and states the result of
the job of the same name independently of the Spark plan; the tests compare
the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent

REFERENCE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
