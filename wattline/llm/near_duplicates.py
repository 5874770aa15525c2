"""Near-duplicate documents by weighted MinHash of their word shingles.

A document is the multiset of its five-word windows, and two documents are linked
if the weighted Jaccard similarity of these is ``SIMILARITY`` or more. Signatures
come from darts: hashed points fall on each shingle at a rate that depends only on
its weight, and every coordinate keeps the earliest point, so a whole signature
takes one pass over the darts instead of one pass over the text per coordinate.

Documents that share a band of their signatures are candidates. Copies with equal
shingles are first reduced to one document. In each bucket every document is then
compared with one hub, the one that shares most buckets, as an original does with
its edited copies. Few documents remain that share a bucket with a hub's class but are
not in it. These strangers are compared with all of that class and with each other, in
blocks, so every two documents of a bucket end in one class or have been compared. All
comparisons are exact, on the shingles themselves; no bucket is cut short.

Linked documents form classes, named by their smallest id. Texts without words are
never duplicates. Texts of under five words have one shingle. Rows that share an id
count as one document. Columns other than id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import text_arrays as ta
from wattline.llm.common import materialize, read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 5
COORDINATES = BANDS * BAND_ROWS
#: Darts per document, on average; leaves few coordinates empty.
DARTS = COORDINATES * (np.log(COORDINATES) + 2)
#: Bytes of shingle hashes on either side of one block of comparisons, about.
BLOCK_BYTES = 2 << 20


def powers_of(n: int) -> np.ndarray:
    return ta.powers(n + 1)[0][1:n + 1]


def shingles(part: ta.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle; the n-th occurrence of a shingle in its row counts as an element of its own.

    So the weighted similarity of two rows is the plain Jaccard similarity of their elements.
    """
    starts, ends, rows = ta.words(part, ta.WHITE_SPACE)
    if not len(starts):
        return rows, np.empty(0, np.uint64)
    hashes = ta.span_hashes(part.data, starts, ends)
    total = np.zeros(len(rows), np.uint64)
    for j, power in enumerate(powers_of(SHINGLE_WORDS)):
        same = rows[j:] == rows[:len(rows) - j]
        total[:len(rows) - j][same] += hashes[j:][same] * power
    whole = np.zeros(len(rows), np.bool_)
    whole[:max(len(rows) - SHINGLE_WORDS + 1, 0)] = rows[SHINGLE_WORDS - 1:] == rows[:max(len(rows) - SHINGLE_WORDS + 1, 0)]
    whole |= np.diff(rows, prepend=-1) > 0
    rows, total = rows[whole], ta.mix(total[whole])
    order = np.lexsort((total, rows))
    rows, total = rows[order], total[order]
    new = np.ones(len(rows), np.bool_)
    new[1:] = (rows[1:] != rows[:-1]) | (total[1:] != total[:-1])
    index = np.arange(len(rows))
    occurrence = index - np.maximum.accumulate(np.where(new, index, 0))
    return rows, ta.mix(total + occurrence.astype(np.uint64) * np.uint64(ta.MULTIPLIER))


def signatures(rows: np.ndarray, elements: np.ndarray, n_rows: int) -> np.ndarray:
    """The dart of the lowest rank for each row and coordinate; rows without elements keep zeros."""
    best = np.full(n_rows * COORDINATES, np.inf)
    darts = np.zeros(n_rows * COORDINATES, np.uint64)
    weights = np.bincount(rows, minlength=n_rows)
    reach = DARTS / np.maximum(weights, 1)
    open_rows = weights > 0
    while open_rows.any():
        at = np.flatnonzero(open_rows[rows])
        rank, thrown = np.zeros(len(at)), 0
        while len(at):
            # a few darts on each element, or many where few elements are left
            n = int(np.clip((1 << 17) // len(at), 1, 256))
            salt = np.arange(thrown + 1, thrown + n + 1, dtype=np.uint64) * np.uint64(ta.MULTIPLIER)
            dart = ta.mix(elements[at][:, None] + salt)
            step = -np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53)
            ranks = rank[:, None] + np.cumsum(step, axis=1)
            near = ranks <= reach[rows[at]][:, None]
            dart, who = ta.mix(dart[near]), np.repeat(rows[at], near.sum(axis=1))
            place = who * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(best, place, ranks[near])
            first = best[place] == ranks[near]
            darts[place[first]] = dart[first]
            on = near[:, -1]
            at, rank, thrown = at[on], ranks[on, -1], thrown + n
        # throw farther where a coordinate is still empty
        open_rows &= np.isinf(best.reshape(n_rows, COORDINATES)).any(axis=1)
        reach = reach * 2
    return darts.reshape(n_rows, COORDINATES)


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id, content, bands`` of every row; equal ``content`` means equal shingles, null that there are none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(BANDS, dtype=np.uint64) * np.uint64(ta.INVERSE)
        for batch in batches:
            for part in ta.slices(batch.column("text")):
                rows, elements = shingles(part)
                darts = signatures(rows, elements, part.rows).reshape(part.rows, BANDS, BAND_ROWS)
                bands = ta.mix((darts * powers_of(BAND_ROWS)).sum(axis=2, dtype=np.uint64) + salt).view(np.int64)
                sums = np.zeros((part.rows, 2), np.uint64)
                np.add.at(sums[:, 0], rows, elements)
                np.add.at(sums[:, 1], rows, ta.mix(elements))
                empty = np.bincount(rows, minlength=part.rows) == 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.rows),
                     pa.array([None if e else s.tobytes() for e, s in zip(empty, sums)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(part.rows + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))],
                    ["doc_id", "content", "bands"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        run, "doc_id long, content binary, bands array<long>")


def element_lists(docs: DataFrame) -> DataFrame:
    """``doc_id, elements`` with the shingle elements as sorted 32-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column("text")):
                rows, elements = shingles(part)
                cuts = np.searchsorted(rows, np.arange(part.rows + 1))
                short = (elements >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.rows),
                     pa.array([np.sort(short[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    ["doc_id", "elements"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, elements binary")


def with_hubs(blocked: DataFrame) -> DataFrame:
    """``doc_id, bucket, hub, count`` from ``doc_id, bucket``: each bucket's members with the member that shares most buckets."""
    shared = blocked.groupBy("bucket").count().where("count > 1")
    members = blocked.join(shared, "bucket")
    reach = members.groupBy("doc_id").agg(F.sum("count").alias("reach"))
    hubs = (members.join(reach, "doc_id").groupBy("bucket")
            .agg(F.max(F.struct("reach", (-F.col("doc_id")).alias("id"))).alias("hub")).select("bucket", (-F.col("hub.id")).alias("hub")))
    return members.select("doc_id", "bucket", "count").join(hubs, "bucket").where("doc_id != hub")


def similar(pairs: DataFrame, elements: DataFrame, at_least: float) -> DataFrame:
    """Those of the different pairs ``doc_id, hub`` whose exact similarity is high enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("elements"), batch.column("others")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (a, b))
                both = 0
                if at_least * max(len(x), len(y)) <= min(len(x), len(y)):
                    merged = np.sort(np.concatenate([x, y]), kind="stable")
                    both = int(np.count_nonzero(merged[1:] == merged[:-1]))
                keep.append(both >= at_least * (len(x) + len(y) - both))
            yield batch.select(["doc_id", "hub"]).filter(pa.array(keep, pa.bool_()))

    hub_elements = elements.withColumnRenamed("doc_id", "hub").withColumnRenamed("elements", "others")
    return pairs.join(elements, "doc_id").join(hub_elements, "hub").select(
        "doc_id", "hub", "elements", "others").mapInArrow(run, "doc_id long, hub long")


def strangers_of(tried: DataFrame, roots: DataFrame) -> DataFrame:
    """``class, doc_id``: documents that share a bucket of three or more with a hub, but not its class."""
    own = roots.select("doc_id", F.col("root").alias("own"))
    of_hub = roots.select(F.col("doc_id").alias("hub"), F.col("root").alias("class"))
    return (tried.where("count > 2").join(own, "doc_id", "left").join(of_hub, "hub", "left")
            .select(F.coalesce("class", "hub").alias("class"), "doc_id", F.coalesce("own", "doc_id").alias("own"))
            .where("class != own").select("class", "doc_id").distinct())


def links_of_strangers(strangers: DataFrame, roots: DataFrame, elements: DataFrame, at_least: float) -> DataFrame:
    """Links ``doc_id, hub`` between strangers of a class and its members, or each other.

    Both sides of a class are dealt into blocks of bounded size, and every two blocks meet in a task of their own.
    """
    classes = strangers.select("class").distinct()
    members = (roots.select(F.col("root").alias("class"), "doc_id").join(classes, "class", "left_semi")
               .unionByName(classes.select("class", F.col("class").alias("doc_id"))).unionByName(strangers))
    left, right = (materialize(side.join(elements, "doc_id")) for side in (strangers, members))

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("class").agg(F.ceil(F.sum(F.length("elements")) / BLOCK_BYTES).alias(name))

    sizes = parts(left, "lefts").join(parts(right, "rights"), "class")

    def dealt(side: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return (side.join(sizes, "class").withColumn(own, F.pmod(F.xxhash64("doc_id"), own)).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("class", F.col("lefts").cast("long").alias("l"), F.col("rights").cast("long").alias("r"), F.lit(asks).alias("asks"), "doc_id", "elements"))

    def compare(block: pa.Table) -> pa.Table:
        some, others = block.filter(block.column("asks")), block.filter(pc.invert(block.column("asks")))
        found = [np.empty(0, np.int64)] * 2
        if some.num_rows and others.num_rows:
            lists = [np.frombuffer(x.as_buffer(), np.uint32) for t in (some, others) for x in t.column("elements")]
            lengths = np.array([len(x) for x in lists])
            numbers = np.unique(np.concatenate(lists), return_inverse=True)[1]
            ends = np.cumsum(lengths)
            first, n = ends[some.num_rows - 1], some.num_rows
            ids = others.column("doc_id").to_numpy()
            mark = np.zeros(len(numbers), np.bool_)
            for i, doc_id in enumerate(some.column("doc_id").to_pylist()):
                own = numbers[ends[i] - lengths[i]:ends[i]]
                mark[own] = True
                both = np.add.reduceat(mark[numbers[first:]], ends[n:] - lengths[n:] - first, dtype=np.int64)
                mark[own] = False
                like = ids[(both >= at_least * (lengths[i] + lengths[n:] - both)) & (ids != doc_id)]
                found = [np.append(found[0], np.full(len(like), doc_id)), np.append(found[1], like)]
        return pa.table({"doc_id": pa.array(found[0], pa.int64()), "hub": pa.array(found[1], pa.int64())})

    return (dealt(left, "lefts", "rights", True).unionByName(dealt(right, "rights", "lefts", False))
            .groupBy("class", "l", "r").applyInArrow(compare, "doc_id long, hub long"))


def components(links: DataFrame) -> DataFrame:
    """``doc_id, root`` of every linked document, the root being the smallest id that links lead to.

    Links are turned to ever smaller ids, first for larger neighbours, then for
    smaller ones, until each document points at its root.
    """
    def turn(edges: DataFrame) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        return (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                .unionByName(least.select("u", F.col("m").alias("v"))).distinct())

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = materialize(links.select(F.greatest("doc_id", "hub").alias("u"), F.least("doc_id", "hub").alias("v")).distinct())
    before, now = None, state(edges)
    while now != before:
        edges = materialize(turn(edges))
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("root"))


def near_duplicates(docs: DataFrame, at_least: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` of every row of ``docs`` (doc_id, text)."""
    rows = materialize(signed(docs))
    firsts = (rows.where(F.col("content").isNotNull() & F.col("doc_id").isNotNull()).groupBy("content")
              .agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("content", "first.*"))
    banded = firsts.select("doc_id", F.explode("bands").alias("bucket")).distinct()
    tried = materialize(with_hubs(banded))
    pairs = tried.select("doc_id", "hub").distinct()
    wanted = pairs.select("doc_id").union(pairs.select("hub")).distinct()
    elements = materialize(element_lists(docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").join(wanted, "doc_id"))
                           .groupBy("doc_id").agg(F.min("elements").alias("elements")))
    links = materialize(similar(pairs, elements, at_least))
    roots = components(links)
    more = materialize(links_of_strangers(strangers_of(tried, roots), roots, elements, at_least))
    if not more.isEmpty():
        roots = components(links.unionByName(more))
    same = firsts.select("content", F.col("doc_id").alias("first_id")).join(
        roots.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "content", F.coalesce("root", "first_id").alias("root"))
    classes = rows.select("doc_id", "content").join(same, "content", "left")
    return classes.select("doc_id", F.coalesce("root", "doc_id").alias("class_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their class, one per document id; rows without an id stay."""
    classes = materialize(near_duplicates(docs).where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.count("*").alias("copies")))
    dropped = classes.where("doc_id != class_id").select("doc_id")
    repeated = classes.where("doc_id = class_id AND copies > 1").select("doc_id")
    single = docs.join(dropped.unionByName(repeated), "doc_id", "left_anti")
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document, and whether it stands for its class."""
    return near_duplicates(read_table(spark, data_dir, "documents")).withColumn(
        "representative", F.col("doc_id") == F.col("class_id"))
