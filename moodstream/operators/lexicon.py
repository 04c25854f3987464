"""Load the sentiment word list and the modifier words."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.text import TRIM_WHITE_SPACE

MODIFIER_KINDS = ("up", "down", "negator", "contrast")

# Largest word list that is shipped to tasks inside the plan as a map; bigger
# lists are joined instead (see operators.scoring).
MAX_MAP_ENTRIES = 200_000


def normalise_token(token: Column) -> Column:
    """Unicode white space trimmed from both ends, then lower-cased."""
    return F.lower(F.regexp_replace(token, TRIM_WHITE_SPACE, ""))


def load_lexicon(raw: DataFrame) -> DataFrame:
    """One valence per normalised token: the mean over every row that shares it.

    Rows with a null valence or an empty normalised token are ignored. The mean
    is taken in decimal arithmetic so it does not depend on row order.
    """
    return (raw.select(normalise_token(F.col("token")).alias("token"), F.col("valence"))
               .where(F.col("valence").isNotNull() & (F.length("token") > 0))
               .groupBy("token")
               .agg(F.avg(F.col("valence").cast("decimal(24,12)")).cast("double").alias("valence")))


def load_modifiers(raw: DataFrame) -> DataFrame:
    """Modifier words in lower case with their kind (up, down, negator, contrast)."""
    return (raw.select(F.lower(F.col("word")).alias("word"), F.lower(F.col("kind")).alias("kind"))
               .where(F.col("kind").isin(*MODIFIER_KINDS))
               .groupBy("word").agg(F.min("kind").alias("kind")))


def bucket_count(entries: int, per_bucket: int = 4) -> int:
    """A power of two giving about ``per_bucket`` entries per bucket."""
    n = 1
    while n * per_bucket < entries:
        n *= 2
    return n


def bucket_of(key: Column, buckets: int) -> Column:
    """1-based bucket of a key under Spark's Murmur3 ``hash``, identical on every executor."""
    return F.pmod(F.hash(key), F.lit(buckets)) + F.lit(1)


class HashedLookup:
    """A constant string-keyed lookup that costs O(1) per probe inside the JVM.

    Spark scans map keys linearly, so a word list of thousands of entries is
    split by hash into small maps held in one constant array: a probe hashes
    the key, picks its map by index and scans only a handful of keys. Bucket
    numbers are computed by Spark itself over the (size-checked) table.
    """

    def __init__(self, df: DataFrame, key: str, value: Column, value_type: str,
                 max_entries: int = MAX_MAP_ENTRIES, per_bucket: int = 4):
        count = df.limit(max_entries + 1).count()
        if count > max_entries:
            raise ValueError(f"lookup table has more than {max_entries} entries")
        self.buckets = bucket_count(count, per_bucket)
        rows = (df.select(F.col(key).alias("k"), value.alias("v"), bucket_of(F.col(key), self.buckets).alias("b"))
                  .collect())
        grouped: dict[int, dict] = {}
        for r in rows:
            grouped.setdefault(r["b"], {})[r["k"]] = r["v"]
        self.value_type = value_type
        self.entries = {r["k"]: r["v"] for r in rows}
        maps = [grouped.get(b, {}) for b in range(1, self.buckets + 1)]
        # One JSON string literal: parsed once by the optimizer (constant
        # folding) into the array of maps, so analysing a plan that uses the
        # lookup stays cheap however many entries it holds.
        self.column = F.from_json(F.lit(json.dumps(maps)), f"array<map<string,{value_type}>>")

    def get(self, key: Column) -> Column:
        """The value for ``key``, or null."""
        return F.try_element_at(F.element_at(self.column, bucket_of(key, self.buckets)), key)

    def contains(self, key: Column) -> Column:
        return F.map_contains_key(F.element_at(self.column, bucket_of(key, self.buckets)), key)

