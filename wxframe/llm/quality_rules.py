"""Quality rules whose cutoffs limit how many good documents they reject.

Each text gets a few counts: symbols, repeated lines, repeated passages, word
lengths.  Fixed rules reject texts that are too short or mostly repetition.
Further cutoffs come from labelled documents: per stratum and measure, the
strictest cutoff is taken for which an exact binomial test shows that it rejects
at most a given share of good documents.  Strata with too few labels for that take
cutoffs tested on the good documents of all strata.  The test level is divided by the
number of tests, so all cutoffs hold together.

Everything is DataFrame or SQL work in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.session import storage_root

# White space between words: U+0020 and U+0009 to U+000D.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
# Measures are binned in steps of a hundredth; the last bin takes all above it.
BINS = 1000
MEASURES = {
    "symbols": lambda: F.col("n_symbols") / F.col("n_words"),
    "repeat_lines": lambda: F.col("n_dup_lines") / F.col("n_words"),
    "repeat_words": lambda: F.col("n_repeat_words") / F.col("n_words"),
    "word_length": lambda: F.col("word_chars") / F.col("n_words"),
}

MEASURE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, not at each use."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows of ``size`` words that occur twice or more."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)) \
        .otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))
    # most texts repeat no window, which a distinct count shows without sorting
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
                .otherwise(_covered(w, size)))


def _covered(windows: Column, size: int) -> Column:
    """Words under repeated windows, given the hash of the window at each word."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(w: Column) -> Column:
        # sorted by content, a repeated window has an equal neighbour
        return F.filter(w, lambda x, k: (F.get(w, k - 1)["h"].eqNullSafe(x["h"]))
                        | (F.get(w, k + 1)["h"].eqNullSafe(x["h"])))

    in_order = F.array_sort(F.transform(_let(placed, repeated), lambda x: x["i"]))
    return F.aggregate(
        in_order, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-size).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(size), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"])


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The counts of each text beside the columns in ``keep``; NULL counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda x: x != "")
    return docs.select(
        *keep,
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                       F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                                       repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(*keep, "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), for k below the mean; 1 otherwise.

    Starts with the term of k, from Stirling's series, and adds the falling terms
    below it.  The terms left out are too small to change a double.
    """
    def log_factorial(x: Column) -> Column:
        y = x + 10.0     # the series is exact enough from 10 on
        series = ((y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi)
                  + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * F.pow(y, F.lit(5.0))))
        steps = sum((F.log(x + float(i)) for i in range(1, 10)), F.lit(0.0))
        return series - steps

    top = (log_factorial(n) - log_factorial(k) - log_factorial(n - k)
           + k * math.log(rate) + (n - k) * math.log1p(-rate))
    # terms fall at least this fast once the result matters
    steps = F.least(k, 20 * F.sqrt(n * rate) + 60).cast("int")
    ratio = (1 - rate) / rate
    total = F.aggregate(
        F.sequence(F.lit(0), steps), F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda acc, i: F.struct((acc["sum"] + acc["term"]).alias("sum"),
                                (acc["term"] * (k - i) * ratio / (n - k + i + 1)).alias("term")),
        lambda acc: acc["sum"])
    return F.when(k < n * rate, F.exp(top) * total).otherwise(1.0)


def fit_cutoffs(good: DataFrame, max_rejected: float = 0.01, error: float = 0.05) -> DataFrame:
    """Per stratum, the highest allowed bin of each measure; the row without stratum is for all others.

    ``good`` has ``stratum`` (not NULL) and the text counts of documents labelled good.
    With probability ``1 - error``, the measures together reject at most ``max_rejected``
    of the good documents in each stratum with enough labels to show that, and of those
    of all strata by the common cutoffs.  The other strata take the common cutoffs, raised
    where these would reject too many of the stratum's own labelled documents.  Only if
    all labels together are too few is there no cutoff.
    """
    measured = good.select(F.explode(F.array("stratum", F.lit(None))).alias("stratum"), *MEASURE_COUNTS).select(
        "stratum", F.explode(F.map_from_arrays(
            F.array(*map(F.lit, MEASURES)), F.array(*[_bin(m()) for m in MEASURES.values()])))
        .alias("measure", "bin"))
    counts = measured.groupBy("stratum", "measure", "bin").count()
    group = Window.partitionBy("stratum", "measure")
    above = group.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    rate = max_rejected / len(MEASURES)
    # a single stratum is the same as all together, which is one test
    tests = good.agg(F.count_distinct("stratum").alias("n")).select(F.when(F.col("n") > 1, F.col("n") + 1).otherwise(1))
    judged = counts.select(
        "stratum", "measure", "bin",
        F.coalesce(F.sum("count").over(above), F.lit(0)).cast("double").alias("rejected"),
        F.sum("count").over(group).cast("double").alias("n"))
    level = F.lit(error / len(MEASURES)) / tests.scalar()
    passed = binomial_tail(F.col("rejected"), F.col("n"), rate) <= level
    limits = judged.groupBy("stratum", "measure").agg(
        F.min(F.when(passed, F.col("bin"))).alias("shown"),
        F.min(F.when(F.col("rejected") <= rate * F.col("n"), F.col("bin"))).alias("seen"))
    common = F.max(F.when(F.col("stratum").isNull(), F.col("shown"))).over(Window.partitionBy("measure"))
    return limits.withColumn("common", common).groupBy("stratum").pivot("measure", list(MEASURES)).agg(F.min(
        F.coalesce("shown", F.when(F.col("common").isNotNull(), F.greatest("common", "seen")))))


def _bin(value: Column) -> Column:
    return F.least(F.floor(100 * F.coalesce(value, F.lit(0.0))), F.lit(BINS)).cast("int")


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                  max_rejected: float = 0.01, error: float = 0.05) -> DataFrame:
    """Counts and verdict of every document.

    ``docs`` has doc_id, text and the ``stratum`` column; ``labels`` has doc_id
    and ``good`` (boolean).  Returns doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed and kept.  A NULL text is empty and so
    fails.  A NULL stratum is a stratum of its own.  Repeated rows each give a row.
    """
    storage_root(docs.sparkSession)
    counts = text_counts(docs.withColumn("stratum", F.coalesce(F.col(stratum).cast("string"), F.lit(""))),
                         ["doc_id", "stratum"])
    # a few numbers per text; stored so that no text is counted twice
    counts = counts.withColumn("base_failed", (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).checkpoint()
    known_good = labels.filter("good").select("doc_id").distinct()
    cutoffs = fit_cutoffs(counts.filter(~F.col("base_failed")).join(known_good, "doc_id", "left_semi"),
                          max_rejected, error)
    common = cutoffs.filter("stratum is null").select(F.struct(*MEASURES).alias("common"))
    within = F.lit(True)
    for name, measure in MEASURES.items():
        within &= F.coalesce(_bin(measure()) <= F.coalesce(F.col(name), F.col("common")[name]), F.lit(True))
    return counts.join(cutoffs, "stratum", "left").join(common, F.lit(True), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & within).alias("kept"))
