"""Quality rules whose cutoffs are certified on labelled documents, in DataFrame operations only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodepulse.llm.arrays import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"

COUNTS = ("_n_words", "_word_chars", "_n_symbols", "_n_lines", "_n_dup_lines", "_n_repeat_words")

FALSE_REJECTIONS = 0.01  # the share of good documents that may be rejected in a stratum, over all signals
CONFIDENCE = 0.95  # that this holds for every stratum and signal at once
GRID = 20  # cutoffs tried for each signal, equally spaced up to the most given here
SIGNALS = {"symbols": 2.0, "repeated_lines": 1.0, "repeated_words": 1.0, "long_words": 40.0}


def count_signals(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to ``docs``, in columns starting with an underscore."""
    text = F.coalesce("text", F.lit(""))
    inner = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = docs.withColumns({"_words": F.split(inner, r"[ \t-\r]+"), "_lines": lines})
    none = F.col("_words")[0] == ""
    counted = counted.withColumns(
        {
            "_n_words": F.when(none, 0).otherwise(F.size("_words")).cast("bigint"),
            "_word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "_n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
            "_n_lines": F.size("_lines").cast("bigint"),
            "_n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "_windows": F.when(
                F.size("_words") > 2,
                F.transform(
                    F.sequence(F.lit(0), F.size("_words") - 3),
                    lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
                ),
            ),
        }
    )
    # Equal windows are neighbours once sorted by hash.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    marked = F.transform("_windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    counted = counted.withColumn("_sorted", F.when(repeats, F.sort_array(marked)))

    def again(x: Column, i: Column) -> Column:
        return x["hash"].eqNullSafe(F.get("_sorted", i - 1)["hash"]) | x["hash"].eqNullSafe(F.get("_sorted", i + 1)["hash"])

    found = F.transform(F.filter("_sorted", again), lambda x: x["at"].cast("bigint"))
    zero = F.lit(0).cast("bigint")
    covered = F.aggregate(
        F.sort_array(found),
        F.struct(zero.alias("end"), zero.alias("n")),
        lambda a, at: F.struct((at + 3).alias("end"), (a["n"] + at + 3 - F.greatest(at, a["end"])).alias("n")),
        lambda a: a["n"],
    )
    # A generator of one row keeps filters on the counts from being evaluated below it, inside the functions above.
    counts = [F.col(name) for name in COUNTS[:-1]] + [F.coalesce(covered, zero).alias(COUNTS[-1])]
    return counted.select(*docs.columns, F.inline(F.array(F.struct(*counts))))


def base_failed() -> Column:
    """Whether a text is too short, or made of repeated words for the most part."""
    return (F.col("_n_words") < 50) | (100 * F.col("_n_repeat_words") > 50 * F.col("_n_words"))


def signals() -> dict[str, Column]:
    """What a cutoff is sought for; higher is worse."""
    words, lines = F.greatest("_n_words", F.lit(1)), F.greatest("_n_lines", F.lit(1))
    return {
        "symbols": F.col("_n_symbols") / words,
        "repeated_lines": F.col("_n_dup_lines") / lines,
        "repeated_words": F.col("_n_repeat_words") / words,
        "long_words": F.col("_word_chars") / words,
    }


def log_tail(k: Column, n: Column, rate: float) -> Column:
    """The logarithm of the chance of ``k`` or fewer hits in ``n`` draws, for ``k`` up to ``rate * n``.

    The sum is kept as a multiple of its next term and that term as a logarithm, so
    neither underflows however large ``n`` is.
    """

    def growth(i: Column) -> Column:  # from the term of i hits to the next
        return (n - i) / (i + 1) * (rate / (1 - rate))

    state = F.aggregate(
        F.sequence(F.lit(0).cast("bigint"), k),
        F.struct((n * math.log1p(-rate)).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct((a["term"] + F.log(growth(i))).alias("term"), ((a["sum"] + 1) / growth(i)).alias("sum")),
    )
    return state["term"] + F.log(state["sum"])


def certified_cutoffs(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """For each ``_stratum`` of documents with their counts, the lowest cutoff of each signal
    that surely rejects few good ones.

    With k of n good documents above a cutoff, it is certified if a true rate at the
    limit would give k or fewer with less than the error left to one test, which is
    shared out over all strata, signals and cutoffs.  Where nothing can be certified
    there is no cutoff.  All labelled documents count.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id")
    held = counted.select("doc_id", "_stratum", *COUNTS).join(good, "doc_id", "left_semi")
    levels = [
        F.struct(F.lit(name).alias("signal"), F.least(F.ceil(value * GRID / SIGNALS[name]), F.lit(GRID + 1)).alias("level"))
        for name, value in signals().items()
    ]
    levels = held.where(~base_failed()).select("_stratum", F.explode(F.array(*levels)).alias("x"))
    counts = levels.groupBy("_stratum", "x.signal", "x.level").count()  # GRID + 2 rows for a stratum and signal
    tried = counts.groupBy("_stratum", "signal").agg(
        F.sum("count").alias("n"), F.collect_list(F.struct("level", "count")).alias("levels")
    )
    strata = F.lit(max(held.select("_stratum").distinct().count(), 1))
    limit = FALSE_REJECTIONS / len(SIGNALS)
    error = F.lit((1 - CONFIDENCE) / len(SIGNALS) / GRID) / strata
    tried = tried.select("_stratum", "signal", "n", "levels", F.explode(F.sequence(F.lit(1), F.lit(GRID))).alias("cut"))
    above = F.aggregate(
        "levels", F.lit(0).cast("bigint"), lambda a, x: a + F.when(x["level"] > F.col("cut"), x["count"]).otherwise(0)
    )
    tried = tried.withColumn("k", above).where(F.col("k") <= limit * F.col("n"))
    # Spark may evaluate the tail before the filter on k, so k is bounded here too.
    tail = log_tail(F.least("k", F.floor(limit * F.col("n"))), F.col("n"), limit)
    lowest = tried.where(tail <= F.log(error)).groupBy("_stratum", "signal").agg(F.min("cut").alias("cut"))
    return lowest.groupBy("_stratum").agg(
        *(F.max(F.when(F.col("signal") == n, F.col("cut") * most / GRID)).alias(f"_max_{n}") for n, most in SIGNALS.items())
    )


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """Add the counts of ``count_signals``, ``_base_failed`` and ``_kept`` to every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good documents).  A document is kept
    unless it fails the base rules or exceeds a certified cutoff of its stratum.  Texts are
    counted once, and the counts are stored with the columns ``keep`` of ``docs`` (default: all).

    A null text counts as empty; strata without enough labels, null among them, have no
    cutoffs; each of several rows with one id is judged by its own text; an empty table gives
    an empty one; other columns pass through, but none may start with an underscore.
    """
    names = docs.columns if keep is None else keep
    own = [F.col(name) for name in names] + [F.col(x) for x in ("doc_id",) if x not in names]
    counted = stored(count_signals(docs).select(*own, F.col(stratum).alias("_stratum"), *COUNTS), "counts")
    cutoffs = certified_cutoffs(counted, labels)
    cutoffs = F.broadcast(cutoffs.withColumnRenamed("_stratum", "_of"))  # only strata with hundreds of labels have one
    judged = counted.join(cutoffs, F.col("_stratum").eqNullSafe(F.col("_of")), "left")
    kept = ~base_failed()
    for name, value in signals().items():
        kept = kept & ~F.coalesce(value > F.col(f"_max_{name}"), F.lit(False))
    return judged.select(*names, *COUNTS, base_failed().alias("_base_failed"), kept.alias("_kept"))
