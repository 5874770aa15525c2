"""Exact removal of passages that an earlier document already holds.

Every byte covered by a 50-byte string that also starts in a document with a smaller
id is removed. Sorting all suffixes of the corpus would find these strings, but takes
many times the corpus in space. Three steps bring that down without losing any:

1. Anchors. Of the 16-byte grams in a 50-byte window, the one with the least hash is
   the window's anchor. Equal windows have equal anchors, and there is one anchor for
   every 18 bytes or so. Anchors found in one document only are set aside; to find
   them, each block of documents sends its hashed anchors once.
2. Suffixes. Those left are sent with the 34 bytes before and 50 bytes after their
   start, once for each different surrounding in a block. Splitters sampled from the
   corpus divide them by their leading bytes into ranges; since a splitter never
   falls between equal grams, no match crosses two ranges. Each range is sorted by
   multikey quicksort, once by what follows and once by what precedes. The common
   prefixes of neighbours then tell which records share any given window, and the
   smallest id among them.
3. Verdicts return to the blocks, where the removed windows are merged.

The documents are kept in blocks, in a table bucketed by block, so that answers are
joined to them without moving the text again.

Null and empty texts have nothing to remove. Rows that share an id never remove text
from each other; documents without an id count as last. Other columns are read only
where asked for, and stay in the blocks beside their text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from wattline.llm import text_arrays as ta
from wattline.llm.common import materialize, partitions_for, read_table
from wattline.session import checkpoint_dir

LENGTH = 50
GRAM = 16
#: Grams that start after the first one in a window, and so the bytes kept before an anchor.
BEFORE = LENGTH - GRAM
CONTEXT = BEFORE + LENGTH
BLOCK_BYTES = 4 << 20
#: Anchors per byte of text, about, and records in one group of each step.
DENSITY = 2 / (BEFORE + 2)
GROUP_ANCHORS = 2_000_000
GROUP_RECORDS = 100_000
SAMPLED_GRAMS = 50_000
CHUNK = 1 << 17
LAST = np.iinfo(np.int64).max


class Anchors(NamedTuple):
    """An anchor's place, hash and document, and the windows it stands for, as least and greatest bytes before it."""
    place: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> Anchors:
    """Anchors of all windows that lie within one text of the block."""
    sizes = np.diff(offsets)
    ends = offsets[1:][sizes >= LENGTH]
    starts = offsets[:-1][sizes >= LENGTH]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends - LENGTH + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).view(np.bool_)
    places, hashes, windows = [], [], []
    low = np.uint64(2 * CHUNK - 1)
    for c in range(0, max(len(data) - LENGTH + 1, 0), CHUNK):
        h = ta.BYTE_CODES[data[c:c + CHUNK + LENGTH - 1]]
        size, power = 1, ta.MULTIPLIER
        while size < GRAM:
            h = h[:-size] * np.uint64(power) + h[size:]
            size, power = size * 2, power * power % (1 << 64)
        least = (ta.mix(h) & ~low) | np.arange(len(h), dtype=np.uint64)
        size = 1
        while size * 2 <= BEFORE + 1:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if rest := BEFORE + 1 - size:
            least = np.minimum(least[:-rest], least[rest:])
        window = np.flatnonzero(inside[c:c + len(least)])
        least = least[window]
        new = np.ones(len(window), np.bool_)
        new[1:] = (least[1:] != least[:-1]) | (np.diff(window) != 1)
        at = np.flatnonzero(new)
        places.append((least[at] & low).astype(np.int64) + c)
        hashes.append(least[at] & ~low)
        windows.append(np.stack([window[at], window[np.append(at[1:], len(window)) - 1]]) + c)
    if not places:
        empty = np.empty(0, np.int64)
        return Anchors(empty, empty.astype(np.uint64), empty, empty, empty)
    place, hashed, window = np.concatenate(places), np.concatenate(hashes), np.concatenate(windows, axis=1)
    return Anchors(place, ta.mix(hashed), np.searchsorted(offsets, place, side="right") - 1, place - window[1], place - window[0])


class Block(NamedTuple):
    ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    anchors: Anchors


def blocks_of(batch: pa.RecordBatch) -> Iterator[Block]:
    for ids, offsets, text in zip(batch.column("ids"), batch.column("offsets"), batch.column("text")):
        offsets, data = np.frombuffer(offsets.as_buffer(), np.int64), np.frombuffer(text.as_buffer(), np.uint8)
        yield Block(np.frombuffer(ids.as_buffer(), np.int64), offsets, data, find_anchors(data, offsets))


def write_blocks(docs: DataFrame) -> DataFrame:
    """``doc_id, text, row`` packed into blocks of whole texts: ``block, ids, offsets, text, grams, rows`` (some sampled grams)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column("text"), BLOCK_BYTES):
                ids = batch.column("doc_id").slice(part.first, part.rows).fill_null(LAST).to_numpy(zero_copy_only=False)
                some = range(0, len(part.data) - GRAM, max(len(part.data) // 100, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.tobytes()], pa.binary()), pa.array([part.offsets.tobytes()], pa.binary()),
                     pa.array([part.data.tobytes()], pa.binary()),
                     pa.array([[part.data[i:i + GRAM].tobytes() for i in some]], pa.list_(pa.binary())),
                     pa.ListArray.from_arrays(pa.array([0, part.rows], pa.int32()), batch.column("row").slice(part.first, part.rows))],
                    ["ids", "offsets", "text", "grams", "rows"])

    spark = docs.sparkSession
    name = f"passage_blocks_{uuid.uuid4().hex}"
    schema = (StructType().add("ids", "binary").add("offsets", "binary").add("text", "binary")
              .add("grams", ArrayType(BinaryType())).add("rows", ArrayType(docs.schema["row"].dataType)))
    packed = docs.mapInArrow(pack, schema)
    (packed.withColumn("block", F.monotonically_increasing_id()).write.format("parquet")
     .option("compression", "zstd").option("path", f"{checkpoint_dir(spark).rstrip('/')}/{name}")
     .bucketBy(partitions_for(spark), "block").saveAsTable(name))
    return spark.table(name)


def requests(block: Block, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashed anchors by group, sorted; one that several documents of the block hold comes twice."""
    group = (block.anchors.hash % np.uint64(groups)).astype(np.int64)
    value = (block.anchors.hash >> np.uint64(32)).astype(np.int64)
    doc = block.ids[block.anchors.doc]
    order = np.lexsort((doc, value, group))
    group, value, doc = group[order], value[order], doc[order]
    key = (group << 32) | value
    same = key[1:] == key[:-1]
    new = np.append(True, ~same)
    second = np.append(False, same & (doc[1:] != doc[:-1]))
    third = second & np.append(False, second[:-1]) & ~new
    keep = new | (second & ~third)
    group, value = group[keep], value[keep].astype(np.uint32)
    cuts = np.flatnonzero(np.diff(group, prepend=-1, append=groups))
    for a, b in zip(cuts, cuts[1:]):
        yield int(group[a]), value[a:b]


def shared_anchors(blocks: DataFrame, groups: int) -> DataFrame:
    """``block, shared``: for each block and group, which of its requested anchors more than one document holds."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block in zip(batch.column("block").to_pylist(), blocks_of(batch)):
                asked = list(requests(block, groups))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(asked), pa.int64()), pa.array([g for g, _ in asked], pa.int64()),
                     pa.array([v.tobytes() for _, v in asked], pa.binary())], ["block", "group", "anchors"])

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("anchors")]
        values = np.concatenate(asked)
        order = np.argsort(values, kind="stable")
        same = np.diff(values[order]) == 0
        shared = np.empty(len(values), np.bool_)
        shared[order] = np.append(same, False) | np.append(False, same)
        cuts = np.cumsum([len(x) for x in asked])[:-1]
        return pa.table({"block": table.column("block"), "group": table.column("group"),
                         "bits": pa.array([np.packbits(x).tobytes() for x in np.split(shared, cuts)], pa.binary())})

    answers = blocks.select("block", "ids", "offsets", "text").mapInArrow(
        ask, "block long, group long, anchors binary").groupBy("group").applyInArrow(answer, "block long, group long, bits binary")
    return answers.groupBy("block").agg(F.collect_list(F.struct("group", "bits")).alias("shared"))


class Records(NamedTuple):
    """The shared anchors of a block, and the different surroundings among them."""
    anchors: Anchors
    doc: np.ndarray       # document id of each anchor
    record: np.ndarray    # surrounding of each anchor
    context: np.ndarray   # of each surrounding: its bytes,
    first: np.ndarray     # smallest document id,
    nearest: np.ndarray   # and windows
    farthest: np.ndarray


def records_of(block: Block, shared: list[dict], groups: int) -> Records:
    bits = {x["group"]: x["bits"] for x in shared or ()}
    known = [np.empty(0, np.uint64)]
    for group, values in requests(block, groups):
        hit = np.unpackbits(np.frombuffer(bits[group], np.uint8), count=len(values)).view(np.bool_)
        known.append((values[hit].astype(np.uint64) << np.uint64(32)) | np.uint64(group))
    a = block.anchors
    key = ((a.hash >> np.uint64(32)) << np.uint64(32)) | (a.hash % np.uint64(groups))
    a = Anchors(*(x[np.isin(key, np.unique(np.concatenate(known)))] for x in a))
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), block.data, np.zeros(LENGTH, np.uint8)])
    context = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)[a.place]
    doc = block.ids[a.doc]
    whole = np.concatenate([context, a.nearest[:, None].astype(np.uint8), a.farthest[:, None].astype(np.uint8)], axis=1)
    order = multikey_order(words_of(whole))
    ordered = whole[order]
    new = np.ones(len(order), np.bool_)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    record = np.empty(len(order), np.int64)
    record[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    at = order[starts]
    first = np.minimum.reduceat(doc[order], starts) if len(order) else doc
    return Records(a, doc, record, context[at], first, a.nearest[at], a.farthest[at])


def words_of(rows: np.ndarray) -> np.ndarray:
    """Rows of bytes as rows of 8-byte numbers that sort alike."""
    width = -(-rows.shape[1] // 8) * 8
    padded = np.zeros((len(rows), width), np.uint8)
    padded[:, :rows.shape[1]] = rows
    return padded.view(">u8").astype(np.uint64)


def multikey_order(words: np.ndarray) -> np.ndarray:
    """Sort rows by their first number, then only those still tied by the next, and so on."""
    order = np.arange(len(words))
    group = np.zeros(len(words), np.int64)
    tied = np.arange(len(words))
    for column in range(words.shape[1]):
        if not len(tied):
            break
        value = words[order[tied], column]
        by = np.lexsort((value, group[tied]))
        order[tied] = order[tied][by]
        value, groups = value[by], group[tied]
        new = np.ones(len(tied), np.bool_)
        new[1:] = (value[1:] != value[:-1]) | (groups[1:] != groups[:-1])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(tied)))
        group[tied] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
    return order


def prefix_classes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of rows, and the length of the prefix that each shares with the one before."""
    order = multikey_order(words_of(rows))
    ordered = rows[order]
    differ = np.ones((len(rows), rows.shape[1] + 1), np.bool_)
    differ[1:, :-1] = ordered[1:] != ordered[:-1]
    common = differ.argmax(axis=1)
    common[:1] = -1
    return order, common


def repeated_windows(context: np.ndarray, doc: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
    """For each record a bit set: bit n if its window from n bytes before the anchor is in a record with a smaller id."""
    after, after_common = prefix_classes(context[:, BEFORE:])
    before, before_common = prefix_classes(np.ascontiguousarray(context[:, :BEFORE][:, ::-1]))
    found = np.zeros(len(doc), np.int64)
    right, left = np.empty(len(doc), np.int64), np.empty(len(doc), np.int64)
    for n in range(BEFORE + 1):
        rows = np.flatnonzero((nearest <= n) & (n <= farthest))
        if not len(rows):
            continue
        right[after] = np.cumsum(after_common < LENGTH - n)
        left[before] = np.cumsum(before_common < n)
        key = right[rows] * (len(doc) + 1) + left[rows]
        order = np.argsort(key)
        new = np.flatnonzero(np.diff(key[order], prepend=-1))
        first = np.minimum.reduceat(doc[rows[order]], new)
        sizes = np.diff(np.append(new, len(rows)))
        later = rows[order][doc[rows[order]] > np.repeat(first, sizes)]
        found[later] |= 1 << n
    return found


def repeated_records(blocks: DataFrame, shared: DataFrame, groups: int, splitters: np.ndarray) -> DataFrame:
    """``block, repeated``: for each block and range, the bit sets of its records."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, answers, block in zip(batch.column("block").to_pylist(), batch.column("shared").to_pylist(), blocks_of(batch)):
                r = records_of(block, answers, groups)
                spans = list(by_range(r, splitters))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(spans), pa.int64()), pa.array([s for s, _ in spans], pa.int64()),
                     *(pa.array([x[rows].tobytes() for _, rows in spans], pa.binary())
                       for x in (r.context, r.first, r.nearest.astype(np.uint8), r.farthest.astype(np.uint8)))],
                    ["block", "range", "context", "doc", "nearest", "farthest"])

    def judge(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])

        doc = joined("doc", np.int64)
        found = repeated_windows(joined("context", np.uint8).reshape(len(doc), CONTEXT), doc,
                                 joined("nearest", np.uint8), joined("farthest", np.uint8))
        cuts = np.cumsum([len(x.as_buffer()) // 8 for x in table.column("doc")])[:-1]
        return pa.table({"block": table.column("block"), "range": table.column("range"),
                         "found": pa.array([x.tobytes() for x in np.split(found, cuts)], pa.binary())})

    records = blocks.select("block", "ids", "offsets", "text").join(shared, "block").mapInArrow(
        send, "block long, range long, context binary, doc binary, nearest binary, farthest binary")
    return (records.groupBy("range").applyInArrow(judge, "block long, range long, found binary")
            .groupBy("block").agg(F.collect_list(F.struct("range", "found")).alias("repeated")))


def by_range(r: Records, splitters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The records of each range of leading bytes."""
    lead = np.ascontiguousarray(r.context[:, BEFORE:BEFORE + GRAM]).view(f"S{GRAM}").ravel()
    number = np.searchsorted(splitters, lead, side="right")
    order = np.argsort(number, kind="stable")
    cuts = np.flatnonzero(np.diff(number[order], prepend=-1, append=len(splitters) + 1))
    for a, b in zip(cuts, cuts[1:]):
        yield int(number[order[a]]), order[a:b]


def removed_bytes(block: Block, shared: list[dict], repeated: list[dict], groups: int, splitters: np.ndarray) -> np.ndarray:
    """Flags of the bytes to remove from a block."""
    r = records_of(block, shared, groups)
    found = np.zeros(len(r.first), np.int64)
    answers = {x["range"]: x["found"] for x in repeated or ()}
    for number, rows in by_range(r, splitters):
        found[rows] = np.frombuffer(answers[number], np.int64)
    # an equal surrounding in an earlier document of the block repeats all windows
    bits = np.where(r.doc > r.first[r.record], -1, found[r.record])
    change = np.zeros(len(block.data) + 1, np.int32)
    for n in range(BEFORE + 1):
        hit = (r.anchors.nearest <= n) & (n <= r.anchors.farthest) & ((bits >> n) & 1 == 1)
        start = r.anchors.place[hit] - n
        change[start] += 1
        change[start + LENGTH] -= 1
    return np.cumsum(change[:-1]) > 0


def without_repeats(docs: DataFrame, others: Sequence[str] = (), as_text: bool = False) -> DataFrame:
    """``row, doc_id, n_bytes, n_removed, n_spans, kept`` of every row.

    ``kept`` holds the remaining bytes, and ``row`` the id and the ``others`` columns as they were.
    ``as_text`` gives the bytes as text; where a cut splits a character, its other bytes go too.
    """
    packed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct("doc_id", *others).alias("row"))
    blocks = write_blocks(packed)
    size = blocks.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = int(size * DENSITY // GROUP_ANCHORS) + 1
    ranges = int(size * DENSITY / 4 // GROUP_RECORDS) + 1
    sample = [bytes(x[0]) for x in blocks.select(F.explode("grams").alias("gram")).orderBy(F.xxhash64("gram")).limit(SAMPLED_GRAMS).collect()]
    grams = np.unique(np.array(sample, f"S{GRAM}"))
    splitters = np.unique(grams[np.arange(1, ranges) * len(grams) // ranges]) if len(grams) else grams
    shared = materialize(shared_anchors(blocks, groups))
    repeated = repeated_records(blocks, shared, groups, splitters)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for answers, found, own, block in zip(batch.column("shared").to_pylist(), batch.column("repeated").to_pylist(),
                                                  batch.column("rows"), blocks_of(batch)):
                removed = removed_bytes(block, answers, found, groups, splitters)
                rows = []
                for a, b in zip(block.offsets, block.offsets[1:]):
                    flags = removed[a:b]
                    n = int(np.count_nonzero(flags))
                    spans = int(np.count_nonzero(flags[1:] & ~flags[:-1])) + int(flags[0]) if n else 0
                    rows.append((int(b - a), n, spans, (block.data[a:b][~flags] if n else block.data[a:b]).tobytes()))
                ids = pa.array(block.ids, pa.int64(), mask=block.ids == LAST)
                kept = [r[3].decode("utf-8", "ignore") if as_text else r[3] for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [own.values, ids, *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3)), pa.array(kept, pa.string() if as_text else pa.binary())],
                    ["row", "doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    judged = blocks.select("block", "ids", "offsets", "text", "rows").join(shared, "block", "left").join(repeated, "block", "left")
    schema = StructType().add("row", packed.schema["row"].dataType).add("doc_id", "long")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return judged.mapInArrow(finish, schema.add("kept", "string" if as_text else "binary"))


def with_shortened_text(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``; rows left without text go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = without_repeats(docs, others, as_text=True).where("n_removed < n_bytes AND kept != ''")
    new = {"doc_id": F.col("row.doc_id").cast("long"), "text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return kept.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed bytes of every document, and the digest of the rest."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
