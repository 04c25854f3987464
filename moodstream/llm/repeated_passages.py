"""Exact removal of long byte strings that occur earlier in the corpus.

Sorting every suffix would move the corpus many times over. A cover of the
positions bounds that: in every string of ``length`` bytes, the gram with the
smallest hash is its anchor, so equal strings have equal anchors at the same
place, and about 3 % of all positions are anchors. The strings with one anchor
form a stretch of text. Per anchor gram, one bucket:

* stretches that equal one of an earlier document are repeated as a whole;
* only where a bucket holds different stretches are they cut into pieces of a
  few strings and compared again, and only those of each stretch's first document;
* what still differs in part is compared string by string.

Repeats inside one document are found in that document alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.hashing import Hashes, blocks, mix
from moodstream.llm.inputs import read_table, same, texts, written

GRAM = 32
PIECE = 8
PLACE_BITS = 31  # longest text that a row can hold
BLOCK = 250_000  # characters searched together, so that their numbers stay in a core's cache


class Texts:
    """The texts of a block as one string of bytes; places count from the start of the block."""

    def __init__(self, block: pd.DataFrame):
        parts = [x.encode() for x in block["text"]]
        self.data = b"".join(parts)
        self.sizes = np.array([len(x) for x in parts], np.int64)
        self.past = np.cumsum(self.sizes)
        self.start = self.past - self.sizes
        self.hashes = Hashes(self.data)

    def of(self, places: np.ndarray) -> np.ndarray:
        """Which text each place is in."""
        return np.searchsorted(self.past, places, side="right")

    def placed(self, lists: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First string, its distance to the anchor and number of strings, for a list of places in each text."""
        lists = [() if x is None else x for x in lists]
        places = np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)
        return (places >> 32) + np.repeat(self.start, [len(x) for x in lists]), (places >> 16) & 0xFFFF, places & 0xFFFF


def _place(first: np.ndarray, lead: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` strings from ``first`` on, whose anchor is ``lead`` bytes after the first of them, as one number."""
    return (first << 32) | (lead << 16) | count


def _stretches(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each anchor, and first and number of its strings."""
    if len(texts.data) < length:
        return (np.zeros(0, np.int64),) * 3
    grams = texts.hashes.all_of(GRAM)
    place = np.uint64((1 << PLACE_BITS) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    starts = np.arange(len(least))
    starts = starts[starts + length <= np.repeat(texts.past, texts.sizes)[:len(least)]]  # no string reaches into the next text
    anchors = (least[starts] & place).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return anchors[first], starts[first], np.diff(first, append=len(anchors))


def _pieces(hashes: Hashes, length: int, first: np.ndarray, lead: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches cut into pieces of ``PIECE`` strings at fixed distances from the anchor.

    The first hash covers the bytes that all strings of a whole piece share, so
    pieces without it in common have no string in common; the second covers the
    piece. Then come its first string, the distance to the anchor and the number of strings.
    """
    low, high = (lead - count + 1) // PIECE, lead // PIECE
    each = high - low + 1
    of = np.repeat(np.arange(len(first)), each)
    step = high[of] - (np.arange(len(of)) - np.repeat(np.cumsum(each) - each, each))
    at = (first + lead)[of]
    whole_end = at - PIECE * step  # the last string of the whole piece
    start = np.maximum(first[of], whole_end - PIECE + 1)
    last = np.minimum((first + count - 1)[of], whole_end)
    core = mix(hashes.of(whole_end, whole_end - PIECE + 1 + length) + step.astype(np.uint64))
    piece = mix(hashes.of(start, last + length) + (at - start).astype(np.uint64))
    return core, piece, start, at - start, last - start + 1


def _each(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Every string of the stretches."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _repeats_inside(texts: Texts, length: int) -> np.ndarray:
    """Starts of strings that also start earlier in the same text; only strings whose anchors recur there can."""
    anchors, first, count = _stretches(texts, length)
    found = pd.DataFrame({"text": texts.of(first), "gram": texts.hashes.of(anchors, anchors + GRAM)})
    again = found.duplicated(keep=False).to_numpy()
    starts = _each(first[again], count[again])
    return starts[pd.DataFrame({"text": texts.of(starts), "string": texts.hashes.of(starts, starts + length)}).duplicated().to_numpy()]


def _repeated(rows: DataFrame) -> DataFrame:
    """The rows whose bucket has another row."""
    rows = written(rows, "places")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return written(rows.join(shared, "bucket"), "shared-places")


def _compare(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places whose cell an earlier document has too, and the first place of each cell in buckets with several cells."""
    owners = written(rows.groupBy("bucket", "cell").agg(F.min("doc_id").alias("owner")), "cell-owners")
    several = owners.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    owned = rows.join(owners, ["bucket", "cell"])
    return (owned.where("doc_id > owner").select("doc_id", "place"),
            owned.where("doc_id = owner").join(several, "bucket").select("doc_id", "place"))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the remaining bytes (``kept``), one row per row of ``docs``.

    Removes each UTF-8 byte covered by a string of ``length`` bytes that also
    starts earlier: in a document with a smaller id, or before it in the same
    one. Strings are judged on the input and never cross documents. A null text
    is an empty one. Rows that share an id, or have none, don't see each other.
    """
    docs = texts(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"bucket long, cell long, doc_id {id_type}, place long"

    def table(block: pd.DataFrame, found: Texts, bucket: np.ndarray, cell: np.ndarray, first: np.ndarray, lead: np.ndarray, count: np.ndarray) -> pd.DataFrame:
        of = found.of(first)
        rows = pd.DataFrame({"bucket": bucket.view(np.int64), "cell": cell.view(np.int64), "of": of})
        new = ~rows.duplicated().to_numpy()
        place = _place(first - found.start[of], lead, count)
        return rows[["bucket", "cell"]].assign(doc_id=block["doc_id"].to_numpy()[of], place=place)[new]

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches, BLOCK):
            found = Texts(block)
            at, first, count = _stretches(found, length)
            stretch = mix(found.hashes.of(first, first + count + length - 1) + (at - first).astype(np.uint64))
            yield table(block, found, found.hashes.of(at, at + GRAM), stretch, first, at - first, count)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches, BLOCK):
            found = Texts(block)
            yield table(block, found, *_pieces(found.hashes, length, *found.placed(block["places"])))

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches, BLOCK):
            found = Texts(block)
            first, _, count = found.placed(block["places"])
            starts = _each(first, count)
            string = found.hashes.of(starts, starts + length)
            yield table(block, found, string, string, starts, 0 * starts, 0 * starts + 1)

    def with_places(places: DataFrame) -> DataFrame:
        # In text order: of a string's places in one document the first must be kept, the others repeat it.
        listed = places.groupBy(F.col("doc_id").alias("in_doc")).agg(F.sort_array(F.collect_list("place")).alias("places"))
        return docs.join(listed, docs.doc_id == listed.in_doc).select("doc_id", "text", "places")

    named = docs.where("doc_id is not null")
    whole, mixed = _compare(_repeated(named.mapInPandas(anchors, schema)))
    part, mixed = _compare(_repeated(with_places(mixed).mapInPandas(pieces, schema)))
    single, _ = _compare(_repeated(with_places(mixed).mapInPandas(strings, schema)))
    marks = (whole.unionByName(part).unionByName(single).groupBy(F.col("doc_id").alias("in_doc"))
             .agg(F.collect_list("place").alias("marks")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches, BLOCK):
            found = Texts(block)
            edges = np.zeros(len(found.data) + 1, np.int64)
            again = _repeats_inside(found, length)
            first, _, count = found.placed(block["marks"])
            np.add.at(edges, np.concatenate([again, first]), 1)
            np.add.at(edges, np.concatenate([again + length, first + count + length - 1]), -1)
            gone = np.cumsum(edges[:-1]) > 0
            begins = gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]
            begins[found.start[found.sizes > 0]] = gone[found.start[found.sizes > 0]]
            removed, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins))
            kept = np.frombuffer(found.data, np.uint8)[~gone].tobytes()
            n_removed = removed[found.past] - removed[found.start]
            start = found.start - removed[found.start]
            yield pd.DataFrame({"doc_id": block["doc_id"].values, "n_bytes": found.sizes, "n_removed": n_removed,
                                "n_spans": spans[found.past] - spans[found.start],
                                "kept": [kept[a:b] for a, b in zip(start, start + found.sizes - n_removed)]})

    return (docs.join(marks, same(docs.doc_id, marks.in_doc), "left").select("doc_id", "text", "marks")
            .mapInPandas(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without 100-byte strings that occur earlier."""
    done = remove_repeats(read_table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
