"""Hard negatives for labelled vectors: close to an anchor, but not as close as its positives.

Vectors are kept as blocks of columns, one per dimension. For each anchor a block's
columns are read by the size of the anchor's component, largest first. What the
columns not yet read can add at most and at least bounds every row's score, and rows
that can't be among the wanted ones leave the candidates before the scan ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.inputs import written

STEP = 8  # columns read between two looks at the bounds
FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """id, label and vector (each component times ``scale``, rounded down) of the usable rows.

    Rows go that have no id, label or vector, or a component that is null or not finite. Of rows
    with one id, the least by label, then vector, counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    least = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row"))
    return least.select(F.col("vec_id").cast("long").alias("id"), "row.*")


def pack(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Rows with vectors of one length, as blocks: ids, labels and the columns, each as bytes."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                for k in range(0, len(rows), block_rows):
                    part = rows.iloc[k:k + block_rows]
                    columns = np.stack(part["vector"].to_numpy()).astype("f8").T
                    yield pd.DataFrame({"size": [size], "ids": [part["id"].to_numpy("i8").tobytes()], "labels": [part["label"].to_numpy("i8").tobytes()], "columns": [columns.tobytes()]})

    return vectors.mapInPandas(blocks, "size int, ids binary, labels binary, columns binary")


class Block:
    """The columns of some rows, with each column's least and greatest value."""

    def __init__(self, size: int, ids: bytes, labels: bytes, columns: bytes):
        self.ids, self.labels = np.frombuffer(ids, "i8"), np.frombuffer(labels, "i8")
        self.columns = np.frombuffer(columns, "f8").reshape(size, len(self.ids))
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The rows that stay wanted, and their scores.

        ``wanted(low, high)`` tells from the bounds of all scores which rows to keep.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.least, anchor * self.greatest]), axis=0)[:, order]
        # Before each step: what the columns from there on add, at least and at most.
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        scores = np.zeros(len(rows))
        for k in range(0, len(order), STEP):
            read = order[k:k + STEP]
            part = self.columns[read] if len(rows) == len(self.ids) else self.columns[read[:, None], rows]
            scores = scores + anchor[read] @ part
            low, high = rest[:, min(k + STEP, len(order))]
            keep = wanted(scores + low, scores + high)
            if not keep.all():
                rows, scores = rows[keep], scores[keep]
            if not len(rows):
                break
        return rows, scores


def _first(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, smaller ids first among equals."""
    return np.lexsort((ids, -scores))[:most]


def _positives(block: Block, anchor: dict, most: int) -> Iterator[tuple]:
    def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if len(low) <= most:
            return np.ones(len(low), bool)
        return high >= np.partition(low, len(low) - most)[len(low) - most]

    rows = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["id"]))
    rows, scores = block.scan(np.asarray(anchor["vector"], "f8"), rows, wanted)
    for k in _first(block.ids[rows], scores, most):
        yield anchor["id"], None, None, block.ids[rows[k]], scores[k]


def _negatives(block: Block, anchor: dict, most: int, lowest: int, highest: int) -> Iterator[tuple]:
    windows = [(p["id"], p["score"], lowest * p["score"], highest * p["score"]) for p in anchor["positives"] if lowest * p["score"] <= highest * p["score"]]
    if not windows:
        return
    bottom, top = min(w[2] for w in windows), max(w[3] for w in windows)
    rows = np.flatnonzero(block.labels != anchor["label"])
    rows, scores = block.scan(np.asarray(anchor["vector"], "f8"), rows, lambda low, high: (100 * high >= bottom) & (100 * low <= top))
    for positive, score, least, greatest in windows:
        inside = np.flatnonzero((100 * scores >= least) & (100 * scores <= greatest))
        for k in inside[_first(block.ids[rows[inside]], scores[inside], most)]:
            yield anchor["id"], positive, score, block.ids[rows[k]], scores[k]


def _search(blocks: DataFrame, anchors: DataFrame, together: int, find: Callable[..., Iterator[tuple]], *limits: int) -> DataFrame:
    """``find`` for every anchor in every block of vectors as long as its own.

    Anchors meet the blocks in groups of about ``together``; copies of a group go to
    different tasks by the blocks' part, so no task gets all blocks.
    """
    groups, parts = -(-anchors.count() // together) or 1, -(-blocks.count() // 16) or 1
    spread = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    grouped = (anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), F.size("vector").alias("size"))
               .agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors")).select("*", spread))
    dealt = blocks.select("*", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Block(row.size, row.ids, row.labels, row.columns)
                found = [hit for anchor in row.anchors for hit in find(block, anchor, *limits)]
                out = pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "other_id", "score"])
                yield out.astype({"positive_id": "Int64", "positive_score": "Int64", "score": "int64"})

    return dealt.join(grouped, ["size", "group", "part"]).select("size", "ids", "labels", "columns", "anchors").mapInPandas(search, FOUND)


def _ranked(found: DataFrame, most: int, *by: str) -> DataFrame:
    """The best ``most`` over all blocks, with their rank."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
                        block_rows: int = 4096, anchors_together: int = 1024) -> DataFrame:
    """For each anchor and each of its positives, the best negatives in a window of scores.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` is a condition on ``id``. A score is
    the inner product of two vectors made whole by ``whole_vectors`` (exact below 2**53). Positives are the
    ``positives`` best other rows with the anchor's label; negatives have another label and a score of
    ``lowest`` to ``highest`` percent of the positive's, so a positive below 0 has none. Ties go to
    smaller ids. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Vectors are compared with those of their own length only; an empty table, and anchors
    without positives or negatives, give no rows. Other columns are not used.
    """
    vectors = written(whole_vectors(rows), "vectors")
    blocks = written(pack(vectors, block_rows), "vector-blocks")
    anchors = vectors.where(is_anchor)
    best = _ranked(_search(blocks, anchors, anchors_together, _positives, positives), positives, "anchor_id")
    known = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives"))
    known = written(anchors.join(known, "id"), "anchors")
    found = _ranked(_search(blocks, known, anchors_together, _negatives, negatives, lowest, highest), negatives, "anchor_id", "positive_id")
    return found.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
