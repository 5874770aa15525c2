"""What each of several document filters removes, in every order they could be applied in.

The figures that the filters judge come from one pass of a byte transducer over each
text. Its table gives, for the state before a byte (between words or inside one) and the
byte's class, whether a word begins or ends there and which characters count. As the
class of a byte alone decides the state after it, whole arrays of bytes go through the
table at once. Words enter an open-addressing hash table; one counts as seen before only
if its bytes equal those in its slot, so equal hashes never merge two words.

Texts equal to one of a smaller document id are found by digest. Rows are counted per
digest before they meet, so a text with very many copies is no burden to one task.

Null texts count as empty, a null language as the empty part. Rows that share an id and
a text are no copies of each other; rows without an id count as last. A document is good
or toxic if any of its labels says so. Other columns are not read. An empty table gives
no parts, and so no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm import text_arrays as ta
from wattline.llm.common import read_table

#: When a document fails each filter, from the figures of its text.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
}
#: The filter that removes copies of documents with smaller ids.
COPIES = "E"

SPACE, CAPITAL, SYMBOL, CONTINUATION, OTHER = range(5)
CLASSES = np.full(256, OTHER, np.uint8)
CLASSES[list(b" \t\n\x0b\x0c\r")] = SPACE
CLASSES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = CAPITAL
CLASSES[list(b"#$%&*|")] = SYMBOL
CLASSES[0x80:0xC0] = CONTINUATION
#: What the transducer notes at a byte.
BEGINS, ENDS, IS_CAPITAL, IS_SYMBOL, IS_CHARACTER = 1, 2, 4, 8, 16
LAST_ID = (1 << 63) - 1


def transducer() -> np.ndarray:
    """Notes by state before the byte (inside a word or not), whether a text begins at the byte, and class."""
    notes = np.zeros((2, 2, 5), np.uint8)
    notes[:, :, CAPITAL] |= IS_CAPITAL
    notes[:, :, SYMBOL] |= IS_SYMBOL
    notes[:, :, [SPACE, CAPITAL, SYMBOL, OTHER]] |= IS_CHARACTER
    notes[0, :, SPACE + 1:] |= BEGINS
    notes[1, 1, SPACE + 1:] |= BEGINS
    notes[1, 1, :] |= ENDS
    notes[1, 0, SPACE] |= ENDS
    return notes.ravel()


NOTES = transducer()


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Different words of each row. All words are inserted at once; those that meet another word try the next slot."""
    mask = (1 << (2 * len(starts)).bit_length()) - 1
    table = np.full(mask + 1, -1, np.int64)
    length = ends - starts
    slot = (ta.mix(ta.span_hashes(data, starts, ends) + rows.astype(np.uint64)) & np.uint64(mask)).astype(np.int64)
    waiting = np.arange(len(starts))
    while len(waiting):
        free = waiting[table[slot[waiting]] < 0]
        table[slot[free]] = free
        owner = table[slot[waiting]]
        seen = (rows[owner] == rows[waiting]) & (length[owner] == length[waiting])
        check = np.flatnonzero(seen & (owner != waiting))
        seen[check] = ta.same_bytes(data, starts[owner[check]], starts[waiting[check]], length[waiting[check]])
        waiting = waiting[~seen]
        slot[waiting] = (slot[waiting] + 1) & mask
    return np.bincount(rows[table[table >= 0]], minlength=n_rows)


def figures(part: ta.Slice) -> list[np.ndarray]:
    """Words, different words, capitals, characters and symbols of each text of a slice."""
    classes = CLASSES[np.append(part.data, np.uint8(0x20))]  # a space after the last text ends its last word
    inside = np.zeros(len(classes), np.uint8)
    inside[1:] = classes[:-1] != SPACE
    begins = np.zeros(len(classes), np.uint8)
    begins[part.offsets] = 1
    notes = NOTES[inside * 10 + begins * 5 + classes]
    starts, ends = np.flatnonzero(notes & BEGINS), np.flatnonzero(notes & ENDS)
    rows = np.searchsorted(part.offsets, starts, side="right") - 1
    filled = np.flatnonzero(np.diff(part.offsets))

    def per_text(note: int) -> np.ndarray:
        total = np.zeros(part.rows, np.int64)
        if len(filled):
            total[filled] = np.add.reduceat((notes[:-1] & note).astype(np.bool_), part.offsets[filled], dtype=np.int64)
        return total

    return [np.bincount(rows, minlength=part.rows), distinct_words(part.data, starts, ends, rows, part.rows),
            per_text(IS_CAPITAL), per_text(IS_CHARACTER), per_text(IS_SYMBOL)]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, part, n_words, n_distinct, n_capitals, n_chars, n_symbols, digest`` of every row (doc_id, text, lang)."""
    names = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column("text")):
                digests = [hashlib.blake2b(part.data[a:b], digest_size=16).digest() for a, b in zip(part.offsets, part.offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(part.first, part.rows) for c in ("doc_id", "part")),
                     *(pa.array(x, pa.int64()) for x in figures(part)), pa.array(digests, pa.binary())],
                    ["doc_id", "part", *names, "digest"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "coalesce(lang, '') AS part", "text").mapInArrow(
        measure, f"doc_id long, part string, {', '.join(n + ' long' for n in names)}, digest binary")


def failures(docs: DataFrame, labels: DataFrame, filters: dict[str, str] | None = None) -> DataFrame:
    """``part, failed, good, toxic, n``: documents by the letters of all filters that they fail."""
    letters = [F.when(F.expr(fails), F.lit(letter)).otherwise("") for letter, fails in (filters or FILTERS).items()]
    # rows without an id have no label; the second key spreads them
    rows = measured(docs).select("doc_id", "part", "digest", F.concat(*letters).alias("failed"),
                                 F.when(F.col("doc_id").isNull(), F.xxhash64("digest")).otherwise(0).alias("spread"))
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("coalesce(quality = 1, false)")).alias("good"), F.max(F.expr("coalesce(toxic = 1, false)")).alias("toxic"))
    by_id = (rows.join(known.withColumn("spread", F.lit(0).cast("long")), ["doc_id", "spread"], "left")
             .groupBy("doc_id", "spread", "digest", "part", "failed", "good", "toxic").agg(F.count("*").alias("n")))
    by_text = by_id.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "n")).alias("first"), F.sum("n").alias("n"))
    least = F.min("first.id").over(Window.partitionBy("digest"))
    originals = by_text.withColumn("originals", F.when(F.col("first.id") == least, F.col("first.n")).otherwise(0))
    split = F.explode(F.array(F.struct(F.col("failed"), F.col("originals").alias("n")),
                              F.struct(F.concat("failed", F.lit(COPIES)).alias("failed"), (F.col("n") - F.col("originals")).alias("n"))))
    return (originals.select("part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"), split.alias("x"))
            .groupBy("part", "x.failed", "good", "toxic").agg(F.sum("x.n").alias("n")))


def interactions(failed: DataFrame, letters: str) -> DataFrame:
    """The audit of every order of the filters ``letters``, from counts by failed filters (see ``failures``)."""
    orders = ["".join(order) for order in permutations(letters)]
    steps = (failed.withColumn("filter_order", F.explode(F.lit(orders)))
             .withColumn("gone", F.when(F.col("failed") == "", 0).otherwise(
                 F.regexp_instr("filter_order", F.concat(F.lit("["), "failed", F.lit("]")))))
             .withColumn("step", F.explode(F.lit(list(range(1, len(letters) + 1)))))
             .withColumn("letter", F.expr("substring(filter_order, step, 1)")))

    def count(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))

    audit = steps.groupBy("part", "filter_order", "step", "letter").agg(
        count("gone = 0 OR gone > step").alias("kept"),
        count("gone = step").alias("removed"),
        count("gone BETWEEN 1 AND step - 1 AND contains(failed, letter)").alias("redundant"),
        count("failed = letter").alias("unique_fails"),
        count("gone = step AND good").alias("good_lost"),
        count("gone = step AND toxic").alias("toxic_lost"))
    return audit.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of the filters over all documents, per language."""
    failed = failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return interactions(failed, "".join(FILTERS) + COPIES)
