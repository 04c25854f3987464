"""Quality rules over whole texts, kept as a ledger of failure bits.

``ledger`` evaluates every rule once per document and stores one bit for each
that failed, with the measurements behind them. A policy is a set of rules in
force; applying one, or asking what a rule removes on its own, needs only the
ledger's bits, not the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.inputs import read_table, texts

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5

# Each rule holds for documents that fail it. Its place in the list is its bit: only append.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 10"),
    ("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("shouting", "2 * n_capitals > word_chars"),
    ("exclamations", "5 * n_exclamations > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
]
BASE = ("few_words", "repeated_phrases")
# Rules in force by policy version; published versions stay as they are.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "2026-12": tuple(name for name, _ in RULES),
}
CURRENT = "2026-12"


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    bits = {name: 1 << k for k, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def _without(text: Column, chars: str) -> Column:
    return F.char_length(F.translate(text, chars, ""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once. As a plain expression it would
    be computed again wherever it appears, inside a lambda once per element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside windows of five words that occur at least twice in the text."""
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1)
        return F.transform(starts, lambda i: F.xxhash64(*[F.element_at(hashes, i + k) for k in range(WINDOW)]))

    def repeats(found: Column) -> Column:
        order = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("window"), i.alias("start"))))
        again = _let(order, lambda o: F.filter(o, lambda x, i: (
            F.get(o, i - 1)["window"].eqNullSafe(x["window"]) | F.get(o, i + 1)["window"].eqNullSafe(x["window"]))))
        return F.sort_array(F.transform(again, lambda x: x["start"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda x, i: F.coalesce(F.least(F.get(starts, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
                           F.lit(0), lambda total, x: total + x)

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_let(repeats(found), covered))

    counted = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(windows(hashes), count))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(counted)


def measure(docs: DataFrame, whole: bool = False) -> DataFrame:
    """doc_id and the measurements that the rules read, one row per row of ``docs``.

    Words are runs of characters other than space and \\\\t to \\\\r. A null or empty text has none.
    With ``whole``, ``document`` holds all columns of the row.
    """
    carried = ["document"] if whole else []
    docs = texts(docs.select("doc_id", "text", F.struct("*").alias("document")), carried=carried)
    text = F.col("text")
    words = F.filter(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " ", -1), lambda w: w != "")
    lines = F.split(text, "\n", -1)
    full = F.filter(lines, lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counts = {
        "n_words": F.size(words), "n_repeat_words": _let(words, _repeat_words),
        "word_chars": _without(text, BLANKS), "n_symbols": F.char_length(text) - _without(text, SYMBOLS),
        "n_lines": _let(full, F.size), "n_dup_lines": _let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_capitals": F.char_length(text) - _without(text, UPPER), "n_exclamations": F.char_length(text) - _without(text, "!"),
    }
    return docs.select("doc_id", *[value.cast("long").alias(name) for name, value in counts.items()], *carried)


def ledger(docs: DataFrame, whole: bool = False) -> DataFrame:
    """``measure`` with ``failures``: bit k is set where the document fails rule k of ``RULES``."""
    bits = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, (_, fails) in enumerate(RULES)]
    return measure(docs, whole).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: str = CURRENT) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablation(rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes.

    One pass over the ledger; an empty ledger gives zeros.
    """
    found = F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long"))
    sums = []
    for k, (name, _) in enumerate(RULES):
        if name in POLICIES[policy]:
            bit = F.lit(1 << k).cast("long")
            sums.append(F.struct(F.lit(name).alias("rule"), F.count_if(found.bitwiseAND(bit) != 0).alias("fail"),
                                 F.count_if(found == bit).alias("only_this_rule")))
    return rows.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of every document, with the verdicts of the base and the current policy."""
    rows = ledger(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~passes("base")).alias("base_failed"), (passes("base") & passes()).alias("kept"), "failures")
