"""Text quality rules per document, and verdicts on whole hosts drawn from them.

A document fails on its own when it is very short or mostly repeats itself, when it has many
symbols or repeated lines, or when its words are too short or long for prose. Failures are then
counted per host. A host with few documents says little about itself, so its failure rate is
shrunk towards the rate of all hosts by a beta prior fitted to the spread of the host rates. Hosts
whose shrunk rate is above a limit lose their remaining documents too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import boxed, saved, text_words, unboxed

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 30
#: Bounds of the mean number of characters in a word.
MEAN_WORD_CHARS = (3, 10)
MAX_HOST_FAILURE_RATE = 0.7
#: The rate of all hosts counts as much as this many documents of a host, at least.
MIN_PRIOR = 2.0


def _bound(value: Column, body) -> Column:
    """`body` over `value`, evaluated once however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by the three-word windows that occur more than once in the array."""
    windows = _bound(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
    ))
    # Most texts repeat nothing, which distinct hashes show without sorting positions.
    return _bound(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")
    ).otherwise(_covered_by_repeats(h)))


def _covered_by_repeats(windows: Column) -> Column:
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _bound(placed, lambda s: F.filter(
        s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, i: F.struct(
            (done["n"] + i + 3 - F.greatest(i, done["end"])).alias("n"), (i + 3).alias("end")),
        lambda done: done["n"].cast("bigint"),
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` plus a struct `quality` with counts over the whole text and `base_failed`, and `junk`.

    `junk` says whether the text breaks a rule on symbols, repeated lines or the length of words.
    A null text has none of anything.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = _bound(text_words(whole), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words"),
    ))
    failed = lambda w: (w["n_words"] < MIN_WORDS) | (
        100 * w["n_repeat_words"] > MAX_REPEATED_PERCENT * w["n_words"])
    measured = docs.withColumn("quality", _bound(counts, lambda w: F.struct(
        w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"),
        F.regexp_count(whole, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")
        .alias("n_dup_lines"),
        w["n_repeat_words"].alias("n_repeat_words"), failed(w).alias("base_failed"),
    )))
    q, (shortest, longest) = measured["quality"], MEAN_WORD_CHARS
    return measured.withColumn("junk", (
        (100 * q["n_symbols"] > MAX_SYMBOL_PERCENT * q["n_words"])
        | (100 * q["n_dup_lines"] > MAX_DUP_LINE_PERCENT * F.size(lines))
        | (q["word_chars"] < shortest * q["n_words"]) | (q["word_chars"] > longest * q["n_words"])))


def _failed(measured: DataFrame) -> Column:
    """Whether a document fails on its own; tables without `junk` go by `base_failed` alone."""
    base = measured["quality"]["base_failed"]
    return base | measured["junk"] if "junk" in measured.columns else base


def host_verdicts(measured: DataFrame, host: str = "source",
                  limit: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: its documents, failures, shrunk failure rate and `host_failed`.

    The beta prior has the mean of the host rates and, by the method of moments, their variance
    beyond what sampling explains. Where they differ no more than chance, all hosts get the mean.
    Documents without a host are a host of their own.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.sum(_failed(measured).cast("bigint")).alias("failed"))
    total = hosts.agg(
        F.sum("n").alias("n"), (F.sum("failed") / F.sum("n")).alias("mean"),
        F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("square"),
        (F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("freedom"),
        F.count("*").alias("hosts"),
    )
    # Between-host variance of a rate, from the weighted sum of squares about the mean.
    spread = total.select(
        "mean",
        ((F.col("square") - F.col("n") * F.pow("mean", F.lit(2))
          - (F.col("hosts") - 1) * F.col("mean") * (1 - F.col("mean")))
         / F.nullif("freedom", F.lit(0.0))).alias("variance"),
    ).select("mean", F.when(
        F.col("variance") > 0,
        F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1, F.lit(MIN_PRIOR)),
    ).otherwise(F.lit(1e12)).alias("weight")).select(F.struct("mean", "weight"))
    prior = spread.scalar()
    rate = (F.col("failed") + prior["mean"] * prior["weight"]) / (F.col("n") + prior["weight"])
    return hosts.withColumn("failure_rate", rate).withColumn(
        "host_failed", F.col("failure_rate") > limit)


def judge(measured: DataFrame, host: str = "source",
          limit: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Measured documents plus `kept`: false where the document or its host failed.

    Every row is kept in the result, repeated rows and rows without a host included.
    """
    verdicts = host_verdicts(measured, host, limit).select("host", "host_failed")
    out = measured.join(verdicts, F.col(host).eqNullSafe(F.col("host")), "left")
    kept = ~_failed(measured) & ~F.col("host_failed")
    return out.withColumn("_kept", kept).select(
        *(measured[c] for c in measured.columns), F.col("_kept").alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they came."""
    apart = ("source", "text")
    measured = measure(boxed(docs, *apart))
    # Measured once, for hosts and documents alike. Texts that fail on their own are not needed again.
    rows = saved(measured.withColumn("text", F.when(~_failed(measured), F.col("text"))))
    return unboxed(judge(rows).where("kept"), docs.columns, apart)
