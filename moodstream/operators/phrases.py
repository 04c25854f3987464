"""Sentiment scores with phrases of the word list taken as units.

Word by word, "not bad" negates a negative word and "kind of" may count as praise. Where the
word list has such a phrase, it replaces its words: it has one valence, and its words neither
score nor modify. Everything else follows :mod:`moodstream.operators.scoring`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.operators.lexicon import MAX_MAP_ENTRIES, HashedLookup
from moodstream.operators.scoring import Scorer, finish_score, is_upper_token, sum_items, token_array


class PhraseScorer:
    """Scores texts with the phrases of ``scorer``'s word list.

    Like the words, phrases are looked up in a constant map up to ``max_map_entries`` of them
    and joined beyond that.
    """

    def __init__(self, scorer: Scorer, max_map_entries: int = MAX_MAP_ENTRIES):
        self.scorer = scorer
        split = scorer.lexicon.select("token", "valence", token_array(F.col("token")).alias("words")).where(F.size("words") >= 2)
        # Of phrases with the same words, the first by code point.
        self.phrases = (split.groupBy(F.array_join("words", " ").alias("words"), F.element_at("words", 1).alias("first"), F.size("words").alias("length"))
                        .agg(F.min(F.struct("token", "valence")).alias("phrase")).select("words", "first", "length", "phrase.*"))
        longest = self.phrases.groupBy("first").agg(F.max("length").alias("longest"))
        self.longest = self.valence = self.spelling = None
        if self.phrases.limit(max_map_entries + 1).count() <= max_map_entries:
            self.longest = HashedLookup(longest, "first", F.col("longest"), "int", max_map_entries)
            self.valence = HashedLookup(self.phrases, "words", F.col("valence"), "double", max_map_entries)
            self.spelling = HashedLookup(self.phrases, "words", F.col("token"), "string", max_map_entries)

    def score(self, df: DataFrame, text: str = "text", out: str = "sentiment_score") -> DataFrame:
        """Adds ``phrases``, those found in text order, and the score. A text without phrases scores as without this class."""
        df = self.scorer.with_items(df, text, "_items").withColumn("_tokens", token_array(F.col(text)))
        df = self._with_candidates(df.withColumn("_words", F.transform("_tokens", lambda t: F.lower(t))), text)
        return (df.withColumn("_found", _without_overlaps(F.col("_candidates")))
                .withColumn("_items", _replaced(F.col("_items"), F.col("_tokens"), F.col("_found")))
                .withColumn("_sum", sum_items(F.col("_items"), self.scorer.rules))
                .withColumn("phrases", F.coalesce(F.transform("_found", lambda m: m["phrase"]), F.array().cast("array<string>")))
                .withColumn(out, finish_score(F.col("_sum"), F.col(text), self.scorer.rules))
                .drop("_items", "_tokens", "_words", "_candidates", "_found", "_sum"))

    def _with_candidates(self, df: DataFrame, text: str) -> DataFrame:
        """Adds the longest phrase at each place (from 0) that has one: start, length, phrase, valence."""
        if self.longest is None:
            return self._candidates_by_join(df, text)

        def words_at(start: Column, length: Column) -> Column:
            return F.array_join(F.slice("_words", start + 1, length), " ")

        def longest_at(word: Column, start: Column) -> Column:
            lengths = F.sequence(F.lit(2), F.least(self.longest.get(word), F.size("_words") - start))
            fits = F.filter(lengths, lambda n: (n >= 2) & self.valence.contains(words_at(start, n)))
            return F.struct(start.alias("start"), F.when(self.longest.get(word).isNotNull(), F.array_max(fits)).alias("length"))

        places = F.filter(F.transform("_words", longest_at), lambda m: m["length"].isNotNull())
        described = F.transform("_places", lambda m: F.struct(m["start"].alias("start"), m["length"].alias("length"),
                                                              self.spelling.get(words_at(m["start"], m["length"])).alias("phrase"),
                                                              self.valence.get(words_at(m["start"], m["length"])).alias("valence")))
        return df.withColumn("_places", places).withColumn("_candidates", described).drop("_places")

    def _candidates_by_join(self, df: DataFrame, text: str) -> DataFrame:
        texts = df.select(F.col(text).alias("_text"), "_words").where("_text IS NOT NULL").dropDuplicates(["_text"])
        starts = texts.select("_text", "_words", F.posexplode("_words").alias("start", "first"))
        lengths = self.phrases.select("first", "length").distinct()
        spans = starts.join(lengths, "first").where("start + length <= size(_words)")
        spans = spans.select("_text", "start", F.array_join(F.slice("_words", F.col("start") + 1, F.col("length")), " ").alias("words"))
        longest = (spans.join(self.phrases, "words").groupBy("_text", "start")
                   .agg(F.max(F.struct("length", F.col("token").alias("phrase"), "valence")).alias("m")))
        found = longest.groupBy("_text").agg(F.array_sort(F.collect_list(F.struct("start", "m.length", "m.phrase", "m.valence"))).alias("_candidates"))
        joined = df.join(found, df[text] == found["_text"], "left").drop("_text")
        none = F.from_json(F.lit("[]"), "array<struct<start:int,length:int,phrase:string,valence:double>>")
        return joined.withColumn("_candidates", F.coalesce("_candidates", none))


def _without_overlaps(candidates: Column) -> Column:
    """Reading from the left, a phrase counts if it starts behind the one before."""
    start = F.struct(F.lit(0).alias("free"), F.slice(candidates, 1, 0).alias("found"))

    def step(read: Column, m: Column) -> Column:
        return F.when(m["start"] >= read["free"], F.struct((m["start"] + m["length"]).alias("free"), F.concat(read["found"], F.array(m)).alias("found"))).otherwise(read)

    return F.aggregate(candidates, start, step, lambda read: read["found"])


def _replaced(items: Column, tokens: Column, found: Column) -> Column:
    """The tokens' items with one item for each phrase in place of its words."""
    def item(x: Column, place: Column) -> Column:
        m = F.get(F.filter(found, lambda m: (m["start"] <= place) & (place < m["start"] + m["length"])), F.lit(0))
        phrase = F.struct(F.lit(None).cast("string").alias("k"), m["valence"].alias("v"), is_upper_token(F.array_join(F.slice(tokens, place + 1, m["length"]), " ")).alias("u"))
        return F.when(m.isNull(), x).when(m["start"] == place, phrase)

    return F.when(F.size(found) == 0, items).otherwise(F.filter(F.transform(items, item), lambda x: x.isNotNull()))
