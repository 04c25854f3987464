"""Groups of near-duplicate documents, by circulant MinHash and exact comparison.

Each document is the set of its five-word shingles. Two permutations give all
coordinates of its signature: the first places the shingles on a circle, the
second numbers the places, and coordinate k is the smallest number found k
places on. Documents that agree in a whole band of coordinates are candidates;
only the exact similarity of their full sets links them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from moodstream.llm.components import components
from moodstream.llm.inputs import read_table, texts, written

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHINGLE = 5
BANDS, ROWS = 48, 6  # a pair at 0.75 shares no band with probability 1e-4
PLACES = 1 << 20
CENTRES = (1, 8)  # members of a band that the others are compared with, turn by turn
FEW = 20  # a shingle that at most so many documents hold is odd; a band of at most so many is small
MAX_HOT = 100_000
PARTS = 16
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _word_hashes(text: Column) -> Column:
    plain = F.translate(text, UPPER + BLANKS, LOWER + " " * len(BLANKS))
    return F.transform(F.filter(F.split(plain, " ", -1), lambda w: w != ""), lambda w: F.xxhash64(w))


def _mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Distinct shingles of a text's word hashes, sorted; a text of fewer than five words is one shingle."""
    words = words.view(np.uint64)
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for k in range(width):
        mixed = mixed + _mix(words[k:k + n] * FACTORS[k])
    return np.unique(_mix(mixed))


class _Circle:
    """Signatures from two permutations, the second one shifted for each coordinate."""

    def __init__(self) -> None:
        numbers = np.random.default_rng(20_011).permutation(PLACES).astype(np.uint32)
        size = BANDS * ROWS
        self.from_place = np.lib.stride_tricks.sliding_window_view(np.concatenate([numbers, numbers[:size]]), size)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        places = (_mix(shingles ^ np.uint64(0x5851F42D4C957F2D)) & np.uint64(PLACES - 1)).astype(np.int64)
        least = np.full(BANDS * ROWS, PLACES, np.uint32)
        for at in range(0, len(places), 512):  # a block's rows stay in the processor's cache
            np.minimum(least, self.from_place[places[at:at + 512]].min(axis=0), out=least)
        keys = np.arange(BANDS, dtype=np.uint64)
        for row in least.reshape(ROWS, BANDS).astype(np.uint64):
            keys = _mix(keys * FACTORS[0] + row)
        return keys.view(np.int64)


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    flat, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return (flat[a:b] for a, b in zip(ends, ends[1:]))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    circle = _Circle()
    for batch in batches:
        size, sums, mixes, bands = [], [], [], []
        for words in _lists(batch.column("words")):
            found = shingle_set(words)
            size.append(len(found))
            sums.append(int(found.sum(dtype=np.uint64).view(np.int64)) if len(found) else 0)
            mixes.append(int(np.bitwise_xor.reduce(_mix(found + np.uint64(1))).view(np.int64)) if len(found) else 0)
            bands.append(circle.bands(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixes, pa.int64()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_sum", "set_mix", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingle_set(words).tobytes() for words in _lists(batch.column("words"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["id", "shingles"])


@F.pandas_udf(LongType())
def _common(a, b):
    import pandas as pd
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(a, b)], dtype="int64")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are at least ``percent`` % alike."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    na, nb = F.octet_length("set_a") / 8, F.octet_length("set_b") / 8
    could = 100 * F.least(na, nb) >= percent * F.greatest(na, nb)
    both = pairs.join(b, "b").join(a, "a").where(could).withColumn("common", _common("set_a", "set_b"))
    return both.where(100 * F.col("common") >= percent * (na + nb - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept, one row per row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, each link being
    a Jaccard similarity of at least ``percent`` %; ``kept`` marks the one
    document of a component that has this id. A text without words, or null,
    is linked with nothing. A row without id belongs to the component of texts
    with the same shingles, if any has an id, and else stays by itself.
    """
    docs = texts(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    hashed = docs.select("doc_id", _word_hashes(F.col("text")).alias("words"))
    schema = f"doc_id {id_type}, n_shingles long, set_sum long, set_mix long, bands array<long>"
    found = written(hashed.mapInArrow(_summaries, schema), "signatures")

    # Texts with equal sets are one node, whatever their number.
    same_set = ["n_shingles", "set_sum", "set_mix"]
    nodes = found.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("node"))
    first = found.join(nodes.where("node is not null").withColumnRenamed("node", "doc_id"), ["doc_id", *same_set], "left_semi")
    members = first.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = written(members.join(shared, "band").distinct(), "bands")
    wanted = members.select("id").distinct()
    sets = written(docs.join(wanted, docs.doc_id == wanted.id, "left_semi")
                   .select("doc_id", _word_hashes(F.col("text")).alias("words"))
                   .mapInArrow(_sets, f"id {id_type}, shingles binary").dropDuplicates(["id"]), "shingle-sets")
    grouped = _link_members(members, sets, percent)

    labelled = nodes.join(grouped, nodes.node == grouped.id, "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    return (found.join(labelled, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _rarity(open_sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """How usual the shingles of the documents ``open_sets`` are.

    The first table has id, size, usual (shingles that more than ``FEW`` of them
    hold), parts (their numbers by a hash), odd (the others) and shared (odd ones
    that another document holds too), without documents that can't link. The second lists the shared odd ones, id
    and shingle.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x, np.int64) for x in batch.column("shingles").to_pylist()]
            ids = batch.column("id").take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found])))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["id", "shingle"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.bincount(np.frombuffer(x, np.int64) % PARTS, minlength=PARTS) for x in batch.column("shingles").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "total"])

    id_type = open_sets.schema["id"].dataType.simpleString()
    open_sets = open_sets.select("id", "shingles")
    each = open_sets.mapInArrow(spread, f"id {id_type}, shingle long")
    held = written(each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")), "shingles")
    # At most MAX_HOT shingles can hold so large a share each. Without them no shingle fills a task of the join.
    total = held.agg(F.sum("n")).first()[0] or 0
    hot = held.where((F.col("n") > FEW) & (F.col("n") > total / MAX_HOT)).select("shingle")
    few = written(each.join(F.broadcast(hot), "shingle", "left_anti")
                  .join(held.where(F.col("n").between(2, FEW)).select("shingle"), "shingle").select("id", "shingle"), "odd-shingles")
    odd = few.withColumn("shared", F.lit(1)).unionByName(held.where("n = 1").select("id", "shingle", F.lit(0).alias("shared")))
    names = [f"p{k}" for k in range(PARTS)]
    odd = written(odd.groupBy("id").agg(F.count("*").alias("odd"), F.sum("shared").alias("shared"),
                                        *[F.count_if(F.pmod("shingle", F.lit(PARTS)) == k).alias(x) for k, x in enumerate(names)]), "odd-counts")
    sized = open_sets.mapInArrow(count, f"id {id_type}, total array<long>").join(odd, "id", "left").fillna(0, ["odd", "shared", *names])
    sized = sized.select("id", "odd", "shared", F.aggregate("total", F.lit(0).cast("long"), lambda x, y: x + y).alias("size"),
                         F.struct(*[(F.col("total")[k] - F.col(x)).alias(x) for k, x in enumerate(names)]).alias("parts"))
    sized = sized.withColumn("usual", F.col("size") - F.col("odd"))
    return written(sized.where(100 * (F.col("usual") + F.col("shared")) >= percent * F.col("size")), "rarity"), few


def _could_link(a: str, b: str, common: Column, percent: int) -> Column:
    """Whether two documents that have ``common`` odd shingles in common may be alike enough.

    Of the usual ones, they have at most the smaller number of each part in common.
    """
    most = sum((F.least(F.col(f"{a}parts.p{k}"), F.col(f"{b}parts.p{k}")) for k in range(PARTS)), common)
    return 100 * most >= percent * (F.col(a + "size") + F.col(b + "size") - most)


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _last_pairs(left: DataFrame, few: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of a band in different components that may still link.

    Small bands give all their pairs. In a large one, most members are copies of
    one text with edits of their own. Two of them either have an odd shingle in
    common, which at most ``FEW`` documents hold, or must both be so close to the
    usual text that hardly any is left outside its component.
    """
    parts = F.least(F.col("x.shared"), F.col("y.shared"))
    apart = F.col("x.component") != F.col("y.component")
    bands = left.groupBy("band").agg(F.count("*").alias("n"), F.min("size").alias("smallest"))
    left = written(left.join(bands, "band"), "open-bands")

    small = left.where(F.col("n") <= FEW)
    pairs = small.alias("x").join(small.alias("y"), "band").where("x.id < y.id").where(apart & _could_link("x.", "y.", parts, percent))
    pairs = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))

    large = left.where(F.col("n") > FEW)
    close = large.where(100 * F.col("usual") - percent * F.col("odd") >= percent * F.col("smallest"))
    mixed = close.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    close = close.join(mixed.select("band", "low"), "band")
    near = (close.where("component <> low").alias("x").join(close.alias("y"), "band")
            .where(apart & _could_link("x.", "y.", F.lit(0), percent)).select(*_ordered("x.id", "y.id")))

    odd = few.join(large.select("id", "component", "size", "parts").distinct(), "id")
    alike = (odd.alias("x").join(odd.alias("y"), "shingle").where("x.id < y.id").where(apart)
             .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"), *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "xy" for c in ("size", "parts")])
             .agg(F.count("*").alias("common")).where(_could_link("x_", "y_", F.col("common"), percent)).select("a", "b"))
    return pairs.unionByName(near).unionByName(alike)


def _link_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of all links between members of a band.

    Comparing every pair of a large group would grow with its square. So each
    band first compares its members with one of them, then with a few that have
    the fewest odd shingles, where they are not in one component yet. That joins
    nearly all copies of a text. Of the pairs still in different components after
    that, all that may link are compared.
    """
    spark = members.sparkSession
    tried = spark.createDataFrame([], sets.select(F.col("id").alias("a"), F.col("id").alias("b")).schema)
    grouped = tried.select(F.col("a").alias("id"), F.col("b").alias("component"))
    few = None
    for turn, centres in enumerate([*CENTRES, None]):
        if turn == 1:
            still_open = members.join(mixed, "band")
            rarity, few = _rarity(sets.join(still_open.select("id").distinct(), "id"), percent)
            members = written(still_open.join(rarity, "id"), "bands")
        now = members.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = now.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("band")
        if centres:
            draw = F.xxhash64("id", F.lit(turn))
            order = [F.col("odd"), draw.alias("draw")] if turn else [draw.alias("draw")]
            could = _could_link("", "centre.", F.least("shared", "centre.shared"), percent) if turn else F.lit(True)
            centre = (now.groupBy("band", F.pmod(draw, F.lit(centres)).alias("slot"))
                      .agg(F.min(F.struct(*order, *[c for c in now.columns if c not in ("band", "odd")])).alias("centre")))
            pairs = (now.join(centre.join(mixed, "band"), "band").where("component <> centre.component").where(could)
                     .select(*_ordered("id", "centre.id")))
        else:
            pairs = _last_pairs(now.join(mixed, "band", "left_semi"), few, percent)
        pairs = written(pairs.distinct().join(tried, ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            continue
        tried = tried.unionByName(pairs)
        known = grouped.select(F.col("id").alias("a"), F.col("component").alias("b"))  # stands for all links found before
        grouped = components(known.unionByName(_linked(pairs, sets, percent)))
    return grouped


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
