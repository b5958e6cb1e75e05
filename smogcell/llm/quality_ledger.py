"""Quality rules whose outcomes are kept, so that policies can change without a new scan.

`measure` reads every text once and notes its measurements. `ledger` evaluates every
rule on them and stores the failures as one bit mask per document. A policy is a named,
dated choice of rules: `apply_policy` and `ablations` work on the masks alone. All of it
is DataFrame expressions; nothing runs in Python and nothing but the ablation counts is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.session import table_path

#: Rules in the order of their bits; append new ones, never reorder. Each condition says when a text fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and 100 * n_dup_lines > 40 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
BASE_RULES = ("few_words", "repeated_words")
#: Versions stay as they were published; a change of mind is a new version.
POLICIES = {"base-1": BASE_RULES, "web-1": tuple(RULES)}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space. A split at one plain character needs no pattern matcher."""
    for gap in "\t\n\v\f\r":
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _repeat_words(words: Column) -> Column:
    """Words that stand in a run of three words which the text holds twice or more."""
    def runs(w: Column) -> Column:
        return F.slice(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), 1, F.size(w) - 2)

    def starts(r: Column) -> Column:
        twice = _let(F.sort_array(r), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i + 1))))
        few = lambda t: F.filter(F.transform(r, lambda x, i: F.when(F.array_contains(t, x), i)), lambda i: i.isNotNull())
        return _let(twice, lambda t: F.when(F.size(t) <= 32, few(t)).otherwise(_let(
            # Many repeats: place all runs side by side instead of looking each up.
            F.array_sort(F.transform(r, lambda x, i: F.struct(x.alias("run"), i.alias("at")))),
            lambda p: F.array_sort(F.transform(F.filter(
                p, lambda x, i: F.coalesce(F.get(p, i - 1)["run"] == x["run"], F.lit(False))
                | F.coalesce(F.get(p, i + 1)["run"] == x["run"], F.lit(False))), lambda x: x["at"])))))

    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    cover = lambda at: F.aggregate(at, nothing, lambda done, i: F.struct(
        (done["words"] + i + 3 - F.greatest(i, done["end"])).alias("words"), (i + 3).alias("end")))["words"]
    return _let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(_let(
        runs(w), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(cover(starts(r))))))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its texts' measurements, in place of columns of the same names.

    Words are runs of anything but ASCII white space; lines count if they hold a word.

    * ``n_words``, and ``word_chars``: the code points in them;
    * ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_lines``, and ``n_dup_lines``: lines equal to an earlier one;
    * ``n_repeat_words``: words in runs of three that the text holds twice or more.

    Null and empty texts measure 0 throughout.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found_words = words(whole)
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(found_words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
                                            _repeat_words(w).alias("repeats")))
    line_counts = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    found = _let(F.struct(counts.alias("w"), line_counts.alias("l")), lambda m: F.struct(
        m["w"]["n"].cast("long").alias("n_words"), m["w"]["chars"].cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        m["l"]["n"].cast("long").alias("n_lines"), (m["l"]["n"] - m["l"]["distinct"]).cast("long").alias("n_dup_lines"),
        m["w"]["repeats"].cast("long").alias("n_repeat_words")))
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in MEASURES]
    return docs.select(*rest, F.inline(F.array(found)))


def _mask(rules) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The measured documents with ``failures``: bit i is set if rule i of `RULES` fails."""
    bits = [F.expr(f"if({fails}, {1 << i}L, 0L)") for i, fails in enumerate(RULES.values())]
    return measure(docs, text).withColumn("failures", sum(bits[1:], bits[0]))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(_mask(POLICIES[policy])).cast("long")) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, that fail it alone, and that stay without it.

    Documents are first counted per distinct mask, of which there are few.
    """
    masks = entries.groupBy(F.col("failures").bitwiseAND(F.lit(_mask(POLICIES[policy])).cast("long")).alias("mask")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(_mask([r])).cast("long").alias("bit"))
                                for r in POLICIES[policy])))
    counted = lambda when: F.coalesce(F.sum(F.when(when, F.col("count"))), F.lit(0))
    return (masks.select("mask", "count", rules.alias("r")).select("mask", "count", "r.*").groupBy("rule").agg(
        counted(F.col("mask").bitwiseAND(F.col("bit")) != 0).alias("failed"),
        counted(F.col("mask") == F.col("bit")).alias("failed_alone"),
        counted(F.col("mask").bitwiseAND(F.bitwise_not("bit")) == 0).alias("kept_without")))


def drop_failing(docs: DataFrame, policy: str = "web-1", text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text passes a policy."""
    entries = ledger(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                                 F.col(f"`{text}`").alias("text")))
    return entries.where(passes(policy)).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the web policy."""
    entries = ledger(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~passes("base-1")).alias("base_failed"), passes("web-1").alias("kept"), "failures")
