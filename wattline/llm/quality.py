"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

``measures`` computes lengths, symbol, stop-word, line and repetition figures of
each text; ``THRESHOLDS`` bounds their ratios. A text is kept if it passes the
base rules (enough words, not mostly repeated word windows) and every threshold.
Null and empty texts count as having no words and are not kept. Rows are judged
one by one, so repeated rows get equal verdicts; no column but the text is read. Stop
words are known for four languages; texts in others lack them and are not kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.common import SPACE, bind, read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = """the of and to in is that it for with by on be was as
le la les de des et en un une que qui est dans pour
der die das und den von zu mit ein eine ist nicht auf
el los del las y por con una se su""".split()

#: Ratio of two measures, least and greatest allowed value (None: no bound).
THRESHOLDS = {
    "characters_per_word": ("word_chars", "n_words", 2.0, 15.0),
    "symbols_per_word": ("n_symbols", "n_words", None, 0.3),
    "exclamations_per_word": ("n_exclamations", "n_words", None, 0.3),
    "stop_words_per_word": ("n_stop_words", "n_words", 0.03, None),
    "repeated_line_share": ("n_dup_lines", "n_lines", None, 0.5),
}


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the list, the first occurrence included.

    Windows are sorted with their positions, so equal ones are neighbours; the
    flagged positions, sorted again, give the size of their union.
    """
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(pairs, lambda s: bind(F.sort_array(F.filter(F.transform(
            s, lambda e, i: F.when((F.get(s, i - 1)["h"] == e["h"]) | (F.get(s, i + 1)["h"] == e["h"]), e["i"])),
            lambda i: i.isNotNull())),
            lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
                                  F.lit(0), lambda total, x: total + x)))

    return bind(windows, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0))


def characters(text: Column, kept: str) -> Column:
    """How many characters of the text belong to the class ``kept``."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", ""))


def measures(text: Column) -> Column:
    """A struct of the figures of one text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    counts = bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words")))
    by_line = bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return bind(counts, lambda c: bind(by_line, lambda b: F.struct(
        c["n_words"].alias("n_words"),
        F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        characters(text, "#*$%&|<>").cast("long").alias("n_symbols"),
        b["n_dup_lines"].alias("n_dup_lines"),
        c["n_repeat_words"].alias("n_repeat_words"),
        c["n_stop_words"].alias("n_stop_words"),
        characters(text, "!").cast("long").alias("n_exclamations"),
        b["n_lines"].alias("n_lines"))))


def verdicts(m: Column, thresholds: dict | None = None) -> tuple[Column, Column]:
    """Whether the base rules fail, and the names of the thresholds that a struct of measures breaks."""
    failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEATED_PERCENT)
    rules = []
    for name, (part, whole, least, most) in (THRESHOLDS if thresholds is None else thresholds).items():
        ratio = m[part] / F.greatest(m[whole], F.lit(1))
        bounds = ([ratio < least] if least is not None else []) + ([ratio > most] if most is not None else [])
        broken = bounds[0] if len(bounds) == 1 else bounds[0] | bounds[1]
        rules.append(F.when(broken, F.lit(name)))
    return failed, F.array_compact(F.array(*rules))


def judged(docs: DataFrame, text: str = "text", thresholds: dict | None = None) -> DataFrame:
    """``docs`` with the struct ``quality``: the measures, ``base_failed``, ``broken`` and ``kept``."""
    def judge(m: Column) -> Column:
        failed, broken = verdicts(m, thresholds)
        return F.struct(m.alias("m"), failed.alias("base_failed"), broken.alias("broken"),
                        (~failed & (F.size(broken) == 0)).alias("kept"))

    return docs.withColumn("quality", bind(measures(F.col(text)), judge))


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    def passes(m: Column) -> Column:
        failed, broken = verdicts(m)
        return ~failed & (F.size(broken) == 0)

    return docs.where(bind(measures(F.col("text")), passes))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    docs = judged(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    others = ["n_stop_words", "n_exclamations", "n_lines"]
    return docs.select("doc_id", *[f"quality.m.{c}" for c in counts], "quality.base_failed", "quality.kept", "quality.broken",
                       *[f"quality.m.{c}" for c in others])
