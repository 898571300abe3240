"""Quality rules over texts, kept as a ledger of failure bits.

``rule_ledger`` evaluates every rule once and stores, per document, the
measurements and one integer whose bit *k* says that rule *k* failed.  What a
corpus keeps is then a question of policy: ``apply_policy`` reads the bits, and
``policy_ablation`` counts what each rule removes, and what it alone removes,
without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.texts import SPACES
from tagloom.sources.tables import read_table

SYMBOLS = "#*$%&|<>"

# Bit k of ``failures`` belongs to the k-th rule.  Every rule is a comparison
# of whole numbers, so its result does not hang on rounding.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 5 * word_chars",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "shouting": "100 * n_upper > 60 * word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A version of the decision: a document goes if any of ``rules`` failed."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
DEFAULT = Policy("2", tuple(RULES))


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the measurements of each whole text; a null text has no words.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    at least twice in the text.  Windows are hashed and sorted within the row,
    so a text of any length costs n log n and no shuffle.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    blank, end = F.lit(SPACES), F.lit("[ \\t-\\r]+")
    trimmed = F.btrim(F.col("t"), blank)
    rows = docs.select(F.col(key).alias("key"), whole.alias("t")).select(
        "key", "t",
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, "[ \\t-\\r]+")).alias("words"),
        F.filter(F.split("t", "\n"), lambda x: F.btrim(x, blank) != "").alias("lines"))
    last = F.size("words") - 3
    windows = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"),
            i.alias("i")))).otherwise(F.array())
    rows = rows.select(
        "key", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("t", end, F.lit(""))).cast("long").alias("word_chars"),
        _count_of("t", SYMBOLS).alias("n_symbols"),
        _count_of("t", "A-Z").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("sorted"))
    starts = F.sort_array(F.transform(F.filter("sorted", _has_equal_neighbour), lambda x: x["i"]))
    rows = rows.withColumn("starts", starts)
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])
    return rows.select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_upper",
                       "n_lines", "n_dup_lines", covered.alias("n_repeat_words"))


def _count_of(text: str, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _has_equal_neighbour(x: Column, i: Column) -> Column:
    """In the sorted windows, equal hashes stand side by side."""
    before, after = F.get("sorted", i - 1)["h"], F.get("sorted", i + 1)["h"]
    return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measurements and ``failures``, the bits of the rules that failed."""
    bits = [F.when(F.expr(failed), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
            for k, failed in enumerate(RULES.values())]
    return measure(docs, key, text).withColumn("failures", sum(bits[1:], bits[0]))


def apply_policy(ledger: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """The ledger with ``kept`` and the version of the policy that decided."""
    return (ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0)
            .withColumn("policy", F.lit(policy.version)))


def policy_ablation(ledger: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Per rule of the policy: documents it removes, and those only it removes.

    Documents are first counted by their failure bits, of which there are at
    most two to the number of rules, so every rule is judged on that count.
    """
    mask = F.lit(policy.mask)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in policy.rules))
    return (patterns.select("bits", "count", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("removes"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("removes_alone")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the decision for every document."""
    ledger = apply_policy(rule_ledger(read_table(spark, folder, "documents")))
    failed = F.col("failures").bitwiseAND(F.lit(BASE.mask)) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "kept", "failures", "n_lines", "n_upper", "policy")
