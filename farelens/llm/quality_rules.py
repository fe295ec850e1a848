"""Quality rules whose outcomes are bits, so that policies can change without reading texts again.

The ledger evaluates every rule once for each document and stores its measurements and one
failure bit per rule. A policy is a set of rules: a document passes when none of their bits
is set. What each rule of a policy rejects alone is counted from the same bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import documents

REPEATED_WINDOW = 3

# Rule name -> condition on the measurements under which a document fails. The order gives
# each rule its bit, so new rules are added at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "shouting": "2 * n_exclaimed > n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named version of the rules to apply."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return reduce(int.__or__, (1 << list(RULES).index(rule) for rule in self.rules), 0)


BASE = Policy("base", ("few_words", "repeated_words"))
CURRENT = Policy("2", tuple(RULES))


def _repeated(windows: Column, size: int) -> Column:
    """Words covered by windows that occur twice or more; ``windows`` is sorted by hash, then position."""
    last = F.size(windows) - 1
    same = lambda a, b: F.get(windows, a)["hash"] == F.get(windows, b)["hash"]
    twice = F.filter(windows, lambda w, k: ((k > 0) & same(k - 1, k)) | ((k < last) & same(k + 1, k)))
    starts = F.array_sort(F.transform(twice, lambda w: w["at"]))
    none = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-size).alias("end"))
    covered = F.aggregate(
        starts, none,
        lambda done, at: F.struct(
            (done["n"] + size - F.greatest(done["end"] - at, F.lit(0))).alias("n"), (at + size).alias("end")
        ),
    )
    return covered["n"]


def measure(docs: DataFrame) -> DataFrame:
    """Count what the rules need: one row per input row with ``doc_id`` and the measurements.

    Words are runs of anything but ASCII white space. Null and empty texts measure 0.
    """
    text = F.coalesce("text", F.lit(""))
    blank = r"[\x20\x09-\x0D]+"
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = docs.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"),
        F.length(F.regexp_replace(text, blank, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    size = REPEATED_WINDOW
    window = lambda w, k: F.struct(
        F.xxhash64(*[F.get("words", k + i) for i in range(size)]).alias("hash"), k.alias("at")
    )
    counted = words.select(
        "doc_id", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.endswith("!"))).cast("long").alias("n_exclaimed"),
        F.array_sort(F.transform(F.slice("words", 1, F.greatest(F.size("words") - size + 1, F.lit(0))), window)).alias("windows"),
    )
    return counted.withColumn("n_repeat_words", _repeated(F.col("windows"), size)).drop("windows")


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failures``, a bit for each rule that the document fails."""
    bits = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(RULES.values())]
    return measure(docs).withColumn("failures", reduce(Column.bitwiseOR, bits).cast("bigint"))


def fails(policy: Policy) -> Column:
    """Whether a document of the ledger fails a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: ``rule, n_failed``, and ``n_only``, which no other rule rejects.

    Documents are first counted by their failure bits, so only as many rows as there are
    combinations of failures are looked at for each rule.
    """
    counts = rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("bigint").alias("bit")) for r in policy.rules])
    of_rule = counts.select("bits", "n", F.explode(rules).alias("r"))
    return of_rule.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"),
    )


def rule_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of every document, with the verdicts of the base and the current policy."""
    return ledger(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE).alias("base_failed"), (~fails(CURRENT)).alias("kept"), "failures", "n_lines", "n_exclaimed",
    )
