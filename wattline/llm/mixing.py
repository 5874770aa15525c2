"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a target of words. As many whole epochs of the source as fit come
first; the rest is filled with documents in the order of exponential keys, divided
by the document's quality weight, so better documents tend to come earlier
(Efraimidis and Spirakis). Keys are a hash of the row and a seed: reruns agree.

No source is sorted whole. Keys fall into ranges of near-equal size, by how they are
distributed given the source's quality weights; only the range in which a source's
budget ends is summed document by document.

A null text has size 0 and takes nothing. Rows with the same id and text are told
apart by nothing and are taken together or not at all, within the range in which
the budget ends. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.common import WORD, materialize, read_table

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
#: Documents per key range, about.
RANGE_ROWS = 5000
#: Tasks that may share the rows of one source when they are joined to its plan.
PARTS = 64
#: Quality weights are counted in this many classes.
CLASSES = 10


def text_size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Weight from 0.1 to 1 that falls with the share of markup and symbol characters."""
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>!{}\[\]=_~^]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(0.1))


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    Weights repeat along the sources by code point, null last. A target stops at
    ``max_epochs`` times the source's size; sources that stop first are those with
    the smallest cap per weight, so one running sum finds the level of the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    caps = sizes.withColumn("_weight", cycle).withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
    rising = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("_cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("_weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = caps.withColumn("_level", (total - before) / others)
    # the level holds from the first source whose cap it does not reach
    level = F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.struct(
        (F.col("_cap") / F.col("_weight")).alias("at"), F.col("_level").alias("level")))).over(everything)["level"]
    target = F.least(F.col("_cap"), F.coalesce(level * F.col("_weight"), F.col("_cap")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def mixed(docs: DataFrame, size: Column, quality: Column, seed: int = SEED, **targets) -> DataFrame:
    """``doc_id, row_key, size, source, source_size, target, taken`` for every row of ``docs`` (doc_id, source, text).

    ``row_key`` is the hash of the text, which tells apart rows that share an id.
    """
    content = F.xxhash64("text")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / F.lit(float(1 << 53))
    rows = materialize(docs.select(
        "doc_id", "source", content.alias("row_key"), size.alias("size"), (-F.log(uniform) / quality).alias("key"),
        F.greatest(F.lit(1), F.least(F.lit(CLASSES), F.ceil(quality * CLASSES))).cast("int").alias("class")))
    shares = F.array(*[F.avg((F.col("class") == c).cast("double")) for c in range(1, CLASSES + 1)])
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"), shares.alias("_shares"))
    plan = materialize(source_targets(totals.select("source", "source_size"), **targets)
                       .join(totals.select(F.col("source").alias("_source"), "_rows", "_shares"), F.col("source").eqNullSafe(F.col("_source")))
                       .select("source", "source_size", "target", "_rows", "_shares",
                               F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))),
                                          F.lit(0)).alias("_epochs"))
                       .withColumn("_budget", F.col("target") - F.col("_epochs") * F.col("source_size")))

    def by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        # a source may hold most rows, so they are dealt out and meet copies of the source's one row
        copies = right.withColumnRenamed("source", "_source").withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        part = F.pmod(F.xxhash64("doc_id", "row_key"), F.lit(PARTS)) == F.col("_part")
        return left.join(copies, F.col("source").eqNullSafe(F.col("_source")) & part, how).drop("_source", "_part")

    # the share of documents with larger keys, which falls as the key grows
    later = sum(F.col("_shares")[c - 1] * F.exp(-F.col("key") * ((c - 0.5) / CLASSES)) for c in range(1, CLASSES + 1))
    ranges = F.floor((1 - later) * F.ceil(F.col("_rows") / RANGE_ROWS)).alias("_range")
    ranged = by_source(rows, plan).select("*", ranges)
    up_to = Window.partitionBy("source").orderBy("_range")
    ends = (ranged.groupBy("source", "_range").agg(F.sum("size").alias("_words"), F.first("_budget").alias("_budget"))
            .withColumn("_end", F.sum("_words").over(up_to)))
    last = (ends.where(F.col("_end") > F.col("_budget")).groupBy("source")
            .agg(F.min(F.struct("_range", (F.col("_end") - F.col("_words")).alias("before"))).alias("_last")))
    order = F.struct("key", "doc_id", "row_key")
    in_order = Window.partitionBy("source").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # the document that crosses the budget is taken if that ends nearer to it
    cut = (by_source(ranged, last).where(F.col("_range") == F.col("_last._range"))
           .withColumn("_end", F.col("_last.before") + F.sum("size").over(in_order))
           .where(F.col("_end") - F.col("size") / 2 <= F.col("_budget"))
           .groupBy("source").agg(F.max(order).alias("_cut")))
    marks = last.join(cut.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    chosen = F.when(F.col("_last").isNull(), F.col("_budget") > 0).otherwise(
        (F.col("_range") < F.col("_last._range"))
        | ((F.col("_range") == F.col("_last._range")) & F.coalesce(order <= F.col("_cut"), F.lit(False))))
    return by_source(ranged, marks, "left").select(
        "doc_id", "row_key", "size", "source", "source_size", "target",
        (F.col("size") * (F.col("_epochs") + chosen.cast("long"))).alias("taken"))


def drawn_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each as many times as the mix takes it."""
    taken = (mixed(docs, text_size(F.col("text")), text_quality(F.col("text")), seed).where("taken > 0")
             .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("row_key").alias("_row"))
             .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_times")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("_key") == F.col("_row"))
    return (docs.withColumn("_key", F.xxhash64("text")).join(taken, same)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = read_table(spark, data_dir, "documents")
    return mixed(docs, text_size(F.col("text")), text_quality(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", "taken")
