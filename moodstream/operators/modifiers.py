"""How much each modifier word matters, to tune the degree and negation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.operators.lexicon import MODIFIER_KINDS
from moodstream.operators.scoring import Scorer, caps_differ, finish_score, sum_valences, token_array, valence_items


def modifier_usage(posts: DataFrame, scorer: Scorer, modifiers_raw: DataFrame, text: str = "text") -> DataFrame:
    """One row per modifier word: its kinds, tokens, posts, posts whose score it changes, and the mean change there.

    Each post is scored again for each of its modifier words, with the word keeping its place but
    modifying nothing. Words are those of ``modifiers_raw``, unused ones too, and all that end in n't.
    """
    # Each item carries its word: an expression of the whole text inside a lambda would run for every token.
    words = F.transform(token_array(F.col("text")), lambda t: F.lower(t))
    whole = scorer.with_items(posts.select(F.col(text).alias("text")), "text", "items")
    whole = whole.withColumn("items", F.zip_with("items", words, lambda x, w: F.struct(x["k"].alias("k"), x["v"].alias("v"), x["u"].alias("u"), w.alias("w"))))

    # What the sums need of a post is gathered once, then summed for each of its modifier words: few of its tokens have a valence or modify.
    used = F.transform(F.filter("items", lambda x: x["k"].isNotNull()), lambda x: x["w"])
    contrasts = F.filter(F.transform("items", lambda x, i: F.when(x["k"] == "contrast", F.struct((i + 1).cast("long").alias("i"), x["w"].alias("w")))), lambda x: x.isNotNull())
    parts = whole.select("text", valence_items(F.col("items")).alias("valences"), caps_differ(F.col("items")).alias("caps"), used.alias("used"), contrasts.alias("contrasts"))

    def summed(valences: Column, contrasts: Column) -> Column:
        return sum_valences(valences, F.col("caps"), F.coalesce(F.get(contrasts, F.lit(0))["i"], F.lit(0).cast("long")), scorer.rules)

    def without(word: Column) -> Column:
        idle = F.transform("valences", lambda x: x.withField("b1", F.when(x["b1"]["w"] != word, x["b1"])).withField("b2", F.when(x["b2"]["w"] != word, x["b2"]))
                           .withField("b3", F.when(x["b3"]["w"] != word, x["b3"])))
        return F.struct(word.alias("word"), F.size(F.filter("used", lambda w: w == word)).alias("occurrences"),
                        summed(idle, F.filter("contrasts", lambda x: x["w"] != word)).alias("idle_sum"))

    sums = parts.select("text", summed(F.col("valences"), F.col("contrasts")).alias("sum"), F.transform(F.array_distinct("used"), without).alias("idle_sums"))
    # explode_outer, as a condition on the words before it would split every text twice.
    single = sums.select("text", "sum", F.explode_outer("idle_sums").alias("m")).select("text", "sum", "m.*").where("word IS NOT NULL")
    score, other = (finish_score(F.col(c), F.col("text"), scorer.rules) for c in ("sum", "idle_sum"))
    changes = single.select("word", "occurrences", F.abs(score - other).alias("change"))
    usage = changes.groupBy("word").agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("posts"), F.count_if(F.col("change") > 0).alias("changed_posts"),
                                        F.avg(F.when(F.col("change") > 0, F.col("change"))).alias("mean_change"))

    kinds = (modifiers_raw.select(F.lower("word").alias("word"), F.lower("kind").alias("kind")).where(F.col("kind").isin(*MODIFIER_KINDS))
             .groupBy("word").agg(F.collect_set("kind").alias("kinds")))
    negators = F.when(F.col("word").endswith("n't"), F.array(F.lit("negator"))).otherwise(F.array().cast("array<string>"))
    none = F.array().cast("array<string>")
    return (usage.join(kinds, "word", "full")
            .select("word", F.array_sort(F.array_union(F.coalesce("kinds", none), negators)).alias("kinds"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("occurrences", "posts", "changed_posts")], "mean_change"))
