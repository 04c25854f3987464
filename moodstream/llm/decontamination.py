"""Documents that hold passages of a benchmark, also where words were changed.

Windows as long as an item are compared with it by edit distance over words. A
random walk copies a window's words one by one, repeating some as coins tell
that depend on the step and the word; windows a few edits apart mostly copy the
same words at the same steps. Windows that agree in all of a few drawn steps are
candidates, and repeating the draws brings the recall to its target. The exact
edit distance decides.

Only windows with enough of the items' runs of two and three words are embedded:
an edit breaks as many runs at most as they have words, so no window within the
distance is passed over.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.inputs import read_table, texts

WORD = re.compile(r"\w+")
WALKS, DRAWS, STEPS = 12, 12, 3  # at 30 % of steps unlike, a pair shares no key with probability 1e-26
BLOCK = 20_000  # items compared in one pass


def edits_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest word edits between ``item`` and any part of ``text``, and where that part ends."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for k, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.concatenate([[k], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(new - steps) + steps  # words only in the text
    end = int(np.argmin(row))
    return int(row[end]), end


class Items:
    """Benchmark items by their number of words, with the hash tables of their walks."""

    def __init__(self, items: list[tuple[object, str]], percent: int):
        words = [(item_id, WORD.findall(text.lower())) for item_id, text in items]
        words = [(item_id, x) for item_id, x in words if x]
        self.number = {w: k for k, w in enumerate(sorted({w for _, x in words for w in x}), 1)}
        self.items = [(item_id, np.array([self.number[w] for w in x])) for item_id, x in words]
        self.many = len(self.number) + 1
        self.by_size: dict[int, list[int]] = defaultdict(list)
        for k, (_, x) in enumerate(self.items):
            self.by_size[len(x)].append(k)
        self.edits = {n: n * percent // 100 for n in self.by_size}
        self.runs = {(n, q): self._all_runs(members, q) for n, members in [(0, range(len(self.items))), *self.by_size.items()] for q in (2, 3)}
        random = np.random.default_rng(3)
        longest = max(self.by_size, default=1)
        self.coins = random.integers(0, 2, (WALKS, 3 * longest, 4096), dtype=np.int8)
        self.draws = {n: random.integers(0, 2 * n, (WALKS, DRAWS, STEPS)) for n in self.by_size}
        self.tables: dict[int, dict[int, set[int]]] = {}
        for n, members in self.by_size.items():
            table = self.tables[n] = defaultdict(set)
            for k, keys in zip(members, self.keys(np.stack([self.items[k][1] for k in members]), n)):
                for key in keys:
                    table[int(key)].add(k)

    def _runs(self, words: np.ndarray, q: int) -> np.ndarray:
        """A number for each run of ``q`` words."""
        n = max(0, len(words) - q + 1)
        out = np.zeros(n, np.int64)
        for k in range(q):
            out = out * self.many + words[k:k + n]
        return out

    def _all_runs(self, members, q: int) -> np.ndarray:
        return np.unique(np.concatenate([[-1], *[self._runs(self.items[k][1], q) for k in members]]))

    def _counts(self, words: np.ndarray, n: int, q: int) -> np.ndarray:
        """How many runs before each word are also in an item of ``n`` words, or in any for 0."""
        runs, these = self.runs[n, q], self._runs(words, q)
        hit = runs[np.minimum(np.searchsorted(runs, these), len(runs) - 1)] == these
        return np.concatenate([[0], np.cumsum(hit), np.full(q - 1, hit.sum())])[:len(words) + 1]

    def _needed(self, n: int, q: int) -> int:
        """Runs that a window keeps however its edits fall."""
        return max(0, n - q + 1 - q * self.edits[n])

    def keys(self, windows: np.ndarray, n: int) -> np.ndarray:
        """The hash keys of all draws from all walks over each window."""
        padded = np.concatenate([windows, np.full((len(windows), 1), -1)], axis=1)
        rows, walks = np.arange(len(windows)), np.arange(WALKS)[:, None]
        at, copied = np.zeros((WALKS, len(windows)), np.int64), np.empty((2 * n, WALKS, len(windows)), np.int64)
        for step in range(2 * n):
            word = copied[step] = padded[rows, at]
            at = np.minimum(at + self.coins[walks, step, word % 4096], n)
        drawn = copied[self.draws[n], walks[:, :, None]]  # walk, draw, step, window
        keys = np.arange(WALKS * DRAWS).reshape(WALKS, DRAWS, 1)
        for step in range(STEPS):
            keys = keys * 1_000_003 + drawn[:, :, step] + 2
        return keys.reshape(WALKS * DRAWS, -1).T

    def find(self, text: str) -> list[tuple[object, int, int]]:
        """Items within reach of some part of the text: id, edits, and the word at which the part ends."""
        number = self.number
        words = np.array([number.get(w, 0) for w in WORD.findall(text.lower())], np.int64)
        if len(words) == 0 or not self.items:
            return []
        count = self._counts(words, 0, 3)
        span = min(max(self.by_size), len(words))
        most = (count[span:] - count[:len(words) + 1 - span]).max()
        found: dict[int, tuple[int, int]] = {}
        for n in self.by_size:
            reach = self.edits[n]
            if len(words) < n - reach or self._needed(n, 3) > most:
                continue
            first = np.arange(max(1, len(words) - n + 1))
            enough = np.ones(len(first), bool)
            for q in (3, 2):
                count = self._counts(words, n, q)
                enough &= count[np.minimum(first + n - q + 1, len(words))] - count[first] >= self._needed(n, q)
            starts = np.flatnonzero(enough)
            whole = np.concatenate([words, np.zeros(max(0, n - len(words)), np.int64)])
            for block in np.array_split(starts, -(-len(starts) // 2000)) if len(starts) else ():
                windows = whole[block[:, None] + np.arange(n)]
                table, near = self.tables[n], defaultdict(list)
                for start, keys in zip(block, self.keys(windows, n).tolist()):
                    for k in set().union(*[table[key] for key in keys if key in table]):
                        near[k].append(int(start))
                for k, at in near.items():
                    done = -1
                    for start in at:
                        if start < done:  # inside the text compared before
                            continue
                        low, done = max(0, start - n), start + n
                        edits, end = edits_within(self.items[k][1], words[low:done + n])
                        if edits <= reach and edits < found.get(k, (reach + 1, 0))[0]:
                            found[k] = edits, low + end
        return [(self.items[k][0], *x) for k, x in found.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 20) -> DataFrame:
    """doc_id, item_id, edits and end_word for each item that some part of a document is close to.

    Close means at most ``percent`` % of the item's words inserted, left out or
    changed; case and punctuation don't count. ``end_word`` is the number of the
    document's words up to the end of the closest part. Items or texts that are
    null or without words match nothing. Copies of a row give copies of its matches.
    """
    spark = docs.sparkSession
    docs = texts(docs)
    items = benchmark.select("item_id", "text").where("text is not null")
    id_types = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = "doc_id {}, item_id {}, edits int, end_word int".format(*id_types)
    blocks = -(-items.count() // BLOCK)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct()
        shared = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])  # one block's items

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            known = Items(shared.value, percent)
            for batch in batches:
                rows = [(doc_id, *x) for doc_id, text in zip(batch["doc_id"], batch["text"]) for x in known.find(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "end_word"])

        found = found.unionByName(docs.mapInPandas(search, schema))
    return found


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
