"""Phrases whose words keep company more often than their frequencies explain, per language.

Corpora repeat themselves: copies, boilerplate, quotations. Prefix-free parsing counts
such text once. Words whose hash is a multiple of ``PERIOD`` end a chunk, so equal text
falls into equal chunks wherever it stands. Chunks overlap by the words that a phrase
may reach beyond them, and a phrase belongs to the chunk in which it begins. Spark
counts equal chunks; phrases are then read from each different chunk once and weighted
with its count.

A phrase is at most as frequent as its parts. So words are counted first, then pairs of
frequent words, then longer phrases whose beginning and end are both frequent. A bitmap
of hashes tells which those are; where two share a bit, a phrase is counted in vain, but
none is missed. The bitmap grows with the frequent phrases up to ``MOST_BITS``; beyond
that it leaves more phrases to be counted, with the same result.

Texts are split into pieces at stops and line ends, and phrases stay within a piece. Only
A-Z change to lower case. Null texts count as empty, a null language as ``und``. Rows
are counted as they are, repeated ones included. Other columns are not read. An empty
table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm import text_arrays as ta
from wattline.llm.common import materialize, read_table, stored

LONGEST = 3
LEAST_COUNT = 10
#: A phrase is dropped if a longer one that holds it is at least this often found, in percent.
CONTAINED_PERCENT = 50
REPORTED = 2000
SHARES = 16
#: Mean number of words in a chunk.
PERIOD = 32
#: Bits of the bitmap for each frequent phrase, in all at most (128 MB), and in one block.
BITS_EACH = 16
MOST_BITS = 1 << 30
BLOCK_BITS = 1 << 15

BREAKS = ta.table(b".,;:!?\n\x0b\x0c\r")
SEPARATORS = BREAKS | ta.table(b" \t")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
SPACE, NEW_PIECE = np.uint8(0x20), np.uint8(0x0A)


def last_in_reach(ends_piece: np.ndarray, further: int) -> np.ndarray:
    """For each word, the last of the next ``further`` words in its piece."""
    last = np.arange(len(ends_piece))
    for _ in range(further):
        last = np.where(ends_piece[last], last, last + 1)
    return last


def chunks_of(part: ta.Slice, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Chunks of a slice of texts: their words, one byte between two; how many words are their own; and their row.

    The byte is a space, or a line end between pieces.
    """
    starts, ends, rows = ta.words(part, SEPARATORS)
    if not len(starts):
        return pa.array([], pa.string()), rows, rows
    data = LOWER[part.data]
    hashes = ta.span_hashes(data, starts, ends)
    breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
    last_of_row = np.append(rows[1:] != rows[:-1], True)
    ends_piece = last_of_row | np.append(breaks[starts[1:]] != breaks[ends[:-1]], True)
    plain = ta.spans(np.append(data, SPACE), starts, ends + 1)
    ends = np.cumsum(ends - starts + 1)
    starts = np.append(0, ends[:-1])
    plain[ends - 1] = np.where(ends_piece, NEW_PIECE, SPACE)
    last = np.flatnonzero(last_of_row | (hashes % np.uint64(PERIOD) == 0))
    first = np.append(0, last[:-1] + 1)
    return ta.strings(plain, starts[first], ends[last_in_reach(ends_piece, longest - 1)[last]] - 1), last - first + 1, rows[first]


def chunks(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``lang, chunk, own, times``: the dictionary of different chunks of ``docs`` (text, lang)."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column("text")):
                found, own, rows = chunks_of(part, longest)
                yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(rows + part.first)), found, pa.array(own, pa.int64())],
                                                 ["lang", "chunk", "own"])

    return (docs.selectExpr("coalesce(lang, 'und') AS lang", "text").mapInArrow(parse, "lang string, chunk string, own long")
            .groupBy("lang", "chunk", "own").agg(F.count("*").alias("times")))


def phrase_counts(dictionary: DataFrame, size: int, known: Broadcast | None = None) -> DataFrame:
    """``lang, phrase, a``: phrases of ``size`` words, those whose beginning and end are both in the bitmap ``known``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column("chunk")):
                starts, ends, rows = ta.words(part, SEPARATORS)
                ends_piece = np.append((rows[1:] != rows[:-1]) | (part.data[ends[:-1]] == NEW_PIECE), True)
                own = batch.column("own").slice(part.first, part.rows).to_numpy()
                place = np.arange(len(rows))
                begins = np.flatnonzero((place < (np.searchsorted(rows, np.arange(part.rows)) + own)[rows])
                                        & (last_in_reach(ends_piece, size - 1) == place + size - 1))
                if known is not None:
                    for shift in (0, 1):
                        begins = begins[is_set(known.value, ta.span_hashes(part.data, starts[begins + shift], ends[begins + shift + size - 2]))]
                at = pa.array(rows[begins] + part.first)
                found = pa.table({"lang": batch.column("lang").take(at), "phrase": ta.strings(part.data, starts[begins], ends[begins + size - 1]),
                                  "times": batch.column("times").take(at)})
                yield from found.group_by(["lang", "phrase"]).aggregate([("times", "sum")]).rename_columns(
                    ["lang", "phrase", "times"]).combine_chunks().to_batches()

    return dictionary.mapInArrow(read, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("a"))


def is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes & np.uint64(8 * len(bitmap) - 1)).astype(np.int64)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(np.bool_)


def bitmap_of(phrases: DataFrame) -> np.ndarray:
    """A bitmap with the bits set that the hashes of the phrases name."""
    bits = min(max(1 << (BITS_EACH * phrases.count()).bit_length(), BLOCK_BITS), MOST_BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column("phrase")):
                hashes = ta.span_hashes(part.data, part.offsets[:-1], part.offsets[1:])
                yield pa.RecordBatch.from_arrays([pa.array((hashes & np.uint64(bits - 1)).astype(np.int64))], ["bit"])

    blocks = (phrases.select("phrase").mapInArrow(place, "bit long")
              .groupBy(F.expr(f"bit div {BLOCK_BITS}").alias("block")).agg(F.bitmap_construct_agg(F.expr(f"bit % {BLOCK_BITS}")).alias("bits")))
    bitmap = np.zeros(bits // 8, np.uint8)
    for block, data in blocks.collect():
        bitmap[block * BLOCK_BITS // 8:(block + 1) * BLOCK_BITS // 8] = np.frombuffer(data, np.uint8)
    return bitmap


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, words, a``: all phrases found ``least`` times or more, and each language's words as the empty phrase."""
    spark = docs.sparkSession
    dictionary = stored(chunks(docs, longest), "phrase-chunks")
    levels = [dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("a")).select("lang", F.lit("").alias("phrase"), F.lit(0).alias("words"), "a")]
    known = None
    for size in range(1, longest + 1):
        level = materialize(phrase_counts(dictionary, size, known).where(F.col("a") >= least))
        levels.append(level.select("lang", "phrase", F.lit(size).alias("words"), "a"))
        if size < longest:
            known = spark.sparkContext.broadcast(bitmap_of(level))
    return reduce(DataFrame.unionByName, levels)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the highest-scoring phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the lowest score,
    and ``n`` all words. The score is a million times ``a * a / (l * r)``, rounded down.
    """
    frequent = frequent_phrases(docs, longest, least)
    whole = frequent.where("words >= 2")

    def counts(of: str, name: str) -> DataFrame:
        return frequent.where("words >= 1").select("lang", F.col("phrase").alias(of), F.col("a").alias(name))

    cuts = (whole.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
            .join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"]))
    product = "CAST({} AS DECIMAL(19, 0)) * CAST({} AS DECIMAL(19, 0))"
    scored = cuts.withColumn("score", F.expr(f"({product.format('a', 'a')} * 1000000) div ({product.format('l', 'r')})"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # every run of words inside a phrase, the phrase itself left out
    inner = F.expr("""filter(flatten(transform(sequence(1, words), i -> transform(sequence(2, words), size ->
        if(size < words AND i + size <= words + 1, array_join(slice(split(phrase, ' '), i, size), ' '), NULL)))), x -> x IS NOT NULL)""")
    held = (whole.where("words >= 3").select("lang", F.explode(inner).alias("phrase"), "a")
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = best.join(held, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {CONTAINED_PERCENT} * a")
    # the best of each share first, so that one task ranks no more than SHARES times the reported phrases
    top = left.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for keys in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        top = top.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    totals = frequent.where("words = 0").select("lang", F.col("a").alias("n"))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                                           F.col("cut.score").cast("long").alias("score"))


def phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-scoring phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
