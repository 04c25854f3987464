"""Packing of tokenised documents into sequences of a fixed length.

How pieces combine depends only on how many there are of each length. Those
counts, at most one per possible length, are all that is planned on: for the
longest length left, one, two or three other lengths that exactly fill the gap
are looked up in an index of length sums and taken as often as they are
available; where nothing fits exactly, the longest piece that fits goes in. The
plan is then joined back to the pieces, numbered within their length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.llm.encoding import encoder_for, read_definition
from moodstream.llm.inputs import read_table, texts, written

PIECES = "doc_id {id_type}, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Each text's token ids and one ``end_id``, cut where longer than ``size``.

    All pieces of a cut document but the first are ``size`` long. ``start`` is
    the number of the document's ids before the piece, ``ids_crc32`` the CRC of
    its ids as little-endian 32-bit numbers. A null text is an empty one: a
    piece with the end id alone.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_definition(tokenizer_file))
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            rows = []
            doc_ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            for doc_id, ids in zip(doc_ids, encoder.ids_of(batch["text"])):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % size or size, total + 1, size)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(memoryview(ids)[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = texts(docs)
    return rows.mapInPandas(pieces, PIECES.format(id_type=rows.schema["doc_id"].dataType.simpleString()))


class _Stock:
    """Pieces left by length, with an index of which sums two lengths can make."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left = np.zeros(size + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self._index()

    def _index(self) -> None:
        self.there = (self.left > 0).astype(np.float64)
        self.there[0] = 0
        self.pairs = np.convolve(self.there, self.there)[: len(self.left)] > 0.5

    def times(self, lengths: list[int]) -> int:
        """How often this combination can be taken."""
        return min(int(self.left[x]) // n for x, n in Counter(lengths).items())

    def take(self, lengths: list[int], times: int) -> None:
        for x in lengths:
            self.left[x] -= times
        if any(self.left[x] == 0 for x in lengths):
            self._index()

    def filling(self, placed: list[int], gap: int) -> list[int] | None:
        """One, two or three lengths that add up to ``gap``, the longest first."""
        if self.times([*placed, gap]):
            return [gap]
        first = np.arange(gap - 1, 0, -1)
        for b in first[(self.there[first] > 0) & (self.there[gap - first] > 0) & (2 * first >= gap)]:
            if self.times([*placed, b, gap - b]):
                return [int(b), int(gap - b)]
        for b in first[(self.there[first] > 0) & self.pairs[gap - first] & (3 * first >= gap)]:
            rest = gap - int(b)
            second = np.arange(min(int(b), rest - 1), (rest - 1) // 2, -1)
            for c in second[(self.there[second] > 0) & (self.there[rest - second] > 0)]:
                if self.times([*placed, b, c, rest - c]):
                    return [int(b), int(c), int(rest - c)]
        return None


def plan_sequences(counts: dict[int, int], size: int = 1024) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each; every piece is in one.

    The work depends on the number of different lengths, not on how many pieces there are.
    """
    stock, plan = _Stock(counts, size), []
    while stock.left.any():
        placed = [int(np.flatnonzero(stock.left)[-1])]
        gap = size - placed[0]
        while gap:
            if exact := stock.filling(placed, gap):
                placed += exact
                break
            fitting = [int(x) for x in np.flatnonzero(stock.left[: gap + 1])[::-1]]
            best = next((x for x in fitting if stock.times([*placed, x])), None)
            if best is None:
                break
            placed.append(best)
            gap -= best
        times = stock.times(placed)
        stock.take(placed, times)
        plan.append((placed, times))
    return plan


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """``pieces`` (see ``cut_pieces``) with ``sequence_id`` and ``offset``, their place in a sequence.

    Places in a sequence are gapless from 0 and hold at most ``size`` ids. An
    empty table gives an empty one; copies of a row are packed as pieces of their own.
    """
    spark = pieces.sparkSession
    pieces = written(pieces, "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # up to ``size`` rows
    used, slots, sequence = Counter(), [], 0
    for lengths, times in plan_sequences(counts, size):
        offset = 0
        for x in lengths:
            slots.append((x, used[x], used[x] + times, sequence - used[x], offset))
            used[x] += times
            offset += x
        sequence += times
    slots = spark.createDataFrame(slots, "slot_length long, first long, past long, shift long, offset long")

    # Numbers within a length: groups of a length first, so that no length lands in one task.
    groups = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = (grouped.groupBy("length", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = (grouped.withColumn("number", F.row_number().over(within) - 1).join(before, ["length", "part"])
                .withColumn("number", F.col("number") + F.col("before")))
    placed = numbered.join(F.broadcast(slots), (F.col("length") == F.col("slot_length"))
                           & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("past")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("number") + F.col("shift")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    return pack(cut_pieces(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json")))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
