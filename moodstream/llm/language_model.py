"""Log-probability of texts under a class-based bigram model learnt from the corpus.

Exchange clustering first assigns the most frequent words, and groups of the
others with the same ending, to classes; their bigram counts have a fixed
maximum size. Each other word is then counted with the classes beside it, and
moves to the class that suits these best. Counts and classes of all words stay
in a table. A text's probability is that of its classes, each given the one
before, times that of each word in its class. Frequent words are looked up
while a text is read; the others are joined to the table. Only a word never
seen has its class from its ending.

Once the words are counted, 64-bit ids stand for them, so that many texts are
read at a time and only numbers are moved.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.llm.hashing import Hashes, blocks
from moodstream.llm.inputs import read_table, texts, written

END = b"\n"  # no word holds white space
UNIT_WORDS = 512
ENDINGS = 256
CLASSES = 48
SIDES = 2 * CLASSES
SIDE_BITS = 7
KNOWN_WORDS = 300_000
PAIRS = 4_000_000  # pairs of a word and a side that a task counts at a time

BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
# The CRC of up to three bytes is a number for their count, changed by one for each byte and its distance from the end.
CRC_OF_COUNT = np.array([zlib.crc32(bytes(n)) % ENDINGS for n in range(4)])
CRC_OF_BYTE = np.array([[(zlib.crc32(bytes([x, *bytes(k)])) ^ zlib.crc32(bytes(k + 1))) % ENDINGS for x in range(256)] for k in range(3)])


def _words(text: str) -> list[bytes]:
    words = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    words.append(END)
    return words


def _ids(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """An id for each word of ``data``: a hash whose last byte is the CRC of the word's last three bytes."""
    codes, size = np.frombuffer(data, np.uint8), end - start
    ending = CRC_OF_COUNT[np.minimum(size, 3)]
    for k in range(3):
        ending ^= np.where(size > k, CRC_OF_BYTE[k][codes[np.maximum(end - 1 - k, 0)]], 0)
    return (Hashes(data).of(start, end).view(np.int64) & -ENDINGS) | ending


def word_ids(words: Iterable[bytes]) -> np.ndarray:
    words = list(words)
    end = np.cumsum([len(w) for w in words], dtype=np.int64)
    return _ids(b"".join(words), end - [len(w) for w in words], end)


def read_ids(rows: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The word ids of all texts in turn, each text's end after its words, and how many each text has."""
    parts = [x.encode().lower() for x in rows]
    data = b"\n".join([*parts, b""])
    edges = np.flatnonzero(np.diff(BLANK[np.frombuffer(data, np.uint8)], prepend=True))
    start, end = edges[::2], edges[1::2]
    before = np.searchsorted(start, np.cumsum([len(x) + 1 for x in parts]))
    return np.insert(_ids(data, start, end), before, END_ID), np.diff(before, prepend=0) + 1


END_ID = int(word_ids([END])[0])


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (lower-case UTF-8 bytes), its ``id`` and ``n``, its occurrences in all texts; one end per text."""
    def table(found: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": found.keys(), "id": word_ids(found), "n": found.values()})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(_words(text))
                if len(found) > 300_000:
                    yield table(found)
                    found = Counter()
        if found:
            yield table(found)

    return (texts(docs).select("text").mapInPandas(count, "word binary, id long, n long")
            .groupBy("id").agg(F.first("word").alias("word"), F.sum("n").alias("n")).select("word", "id", "n"))


def frequent_words(counts: DataFrame, most: int) -> pd.DataFrame:
    """The most frequent words, at most ``most``, down to a count that all words of that count share."""
    levels = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count("*").alias("words")).toPandas()
    levels = levels.sort_values("n", ascending=False)
    fits = levels[levels["words"].cumsum() <= most]
    if fits.empty:
        return counts.orderBy(F.desc("n"), "word").limit(most).toArrow().to_pandas()
    return counts.where(F.col("n") >= int(fits["n"].min())).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])


def unit_bigrams(docs: DataFrame, units: dict[bytes, int]) -> np.ndarray:
    """How often each unit follows each other one; a text starts after an end."""
    size = UNIT_WORDS + ENDINGS
    numbered = word_ids(units)  # in the order of their numbers

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unit = pd.Index(numbered)
        found = np.zeros(size * size, np.int64)
        for block in blocks(batches):
            ids, _ = read_ids(block["text"])
            at = unit.get_indexer(ids)
            at = np.where(at < 0, UNIT_WORDS + ids % ENDINGS, at)
            found += np.bincount(np.roll(at, 1) * size + at, minlength=len(found))  # the last one is an end
        cells = np.flatnonzero(found)
        yield pd.DataFrame({"cell": cells, "n": found[cells]})

    rows = texts(docs).select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.zeros(size * size)
    matrix[rows["cell"]] = rows["n"]
    return matrix.reshape(size, size)


def _h(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = 4) -> np.ndarray:
    """A class per unit: each unit in turn moves to where the bigram likelihood gains most."""
    size = len(bigrams)
    order = np.argsort(-bigrams.sum(axis=0), kind="stable")
    of = np.zeros(size, np.int64)
    of[order] = np.arange(size) % classes
    member = np.eye(classes)[of]
    between = member.T @ bigrams @ member
    for _ in range(rounds):
        moved = 0
        for unit in order:
            after, before, own = bigrams[unit] @ member, bigrams[:, unit] @ member, bigrams[unit, unit]
            if not after.any() and not before.any():
                continue
            old = of[unit]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            rows, columns, inside = between.sum(axis=1), between.sum(axis=0), np.diag(between)
            gain = (_h(between + after) - _h(between)).sum(axis=1) + (_h(between + before[:, None]) - _h(between)).sum(axis=0)
            gain += _h(inside + after + before + own) - _h(inside + after) - _h(inside + before) + _h(inside)
            gain -= _h(rows + after.sum() + own) - _h(rows) + _h(columns + before.sum() + own) - _h(columns)
            new = int(np.argmax(gain))
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            if new != old:
                member[unit] = np.eye(classes)[new]
                of[unit] = new
                moved += 1
        if not moved:
            break
    return of


class Seed:
    """Classes from exchange clustering: of the most frequent words, and of endings for all others."""

    def __init__(self, units: dict[bytes, int], endings: np.ndarray, between: np.ndarray):
        self.ids, self.of_units = word_ids(units), np.array([*units.values()])
        self.endings = endings
        self.between = between  # how often each class follows each other one
        self.end = units[END]

    def classes(self, ids: np.ndarray, others: np.ndarray | None = None) -> np.ndarray:
        """The class of each word; ``others`` are those of words that are no unit, if not by their endings."""
        at = pd.Index(self.ids).get_indexer(ids)
        return np.where(at < 0, self.endings[ids % ENDINGS] if others is None else others, self.of_units[at])


def seed_classes(docs: DataFrame, frequent: list[bytes]) -> Seed:
    units = {w: k for k, w in enumerate(dict.fromkeys([END, *frequent[:UNIT_WORDS - 1]]))}
    bigrams = unit_bigrams(docs, units)
    class_of = exchange_classes(bigrams)
    member = np.eye(CLASSES)[class_of]
    return Seed({w: int(class_of[k]) for w, k in units.items()}, class_of[UNIT_WORDS:], member.T @ bigrams @ member)


def count_neighbours(docs: DataFrame, seed: Seed, bits: int) -> DataFrame:
    """How often each class stands beside each word: lists ``pairs`` and their counts ``n``, by ``part``.

    A pair is the word's id, moved up by ``SIDE_BITS``, and the class after the
    word, or ``CLASSES`` plus the class before it. The part is the first
    ``bits`` bits of the id, so those moved out are not lost.
    """
    def lists(pairs: list[np.ndarray], part: list[np.ndarray]) -> pd.DataFrame:
        pairs, part = np.concatenate(pairs), np.concatenate(part)
        pairs = pairs[np.argsort(part, kind="stable")]
        sizes = np.bincount(part)
        past, here = np.cumsum(sizes), np.flatnonzero(sizes)
        found = [np.unique(pairs[past[k] - sizes[k]:past[k]], return_counts=True) for k in here]
        return pd.DataFrame({"part": here, "pairs": [x for x, _ in found], "n": [n.astype(np.int32) for _, n in found]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, part, size = [], [], 0
        for block in blocks(batches):
            ids, _ = read_ids(block["text"])
            cls = seed.classes(ids)
            # A text's end is also its start; for the sums it doesn't matter which text's start follows an end.
            for side in (np.roll(cls, -1), np.roll(cls, 1) + CLASSES):
                pairs.append((ids << SIDE_BITS) | side)
                part.append((ids.view(np.uint64) >> np.uint64(64 - bits)).astype(np.uint16))
            size += 2 * len(ids)
            if size > PAIRS:
                yield lists(pairs, part)
                pairs, part, size = [], [], 0
        if size:
            yield lists(pairs, part)

    return texts(docs).select("text").mapInPandas(count, "part int, pairs array<long>, n array<int>")


def best_classes(docs: DataFrame, seed: Seed, distinct: int) -> DataFrame:
    """``id`` and class ``cls`` of each of the ``distinct`` words of ``docs``.

    The seed's own words keep their class. Each other one moves to where the
    bigram likelihood gains most while all the rest stay as in the seed.
    """
    bits = min(16, max(SIDE_BITS, (distinct // 10_000).bit_length()))  # 10,000 to 20,000 words a part
    # By side and class; the last two rows are for all sides together.
    beside = np.concatenate([seed.between.T, seed.between, [seed.between.sum(axis=0), seed.between.sum(axis=1)]])
    few = np.arange(9.0)[:, None, None]
    gains_of_few = _h(beside + few) - _h(beside)

    def gain(side: np.ndarray, n: np.ndarray, old: np.ndarray) -> np.ndarray:
        """What ``n`` more neighbours on a side add for each class, when they are first taken from class ``old``."""
        gains = gains_of_few[np.minimum(n, len(few) - 1), side]
        many = np.flatnonzero(n >= len(few))
        gains[many] = _h(beside[side[many]] + n[many, None]) - _h(beside[side[many]])
        rest = np.maximum(beside[side, old] - n, 0)
        gains[np.arange(len(n)), old] = _h(rest + n) - _h(rest)
        return gains

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pairs, n = np.concatenate(rows["pairs"].to_list()), np.concatenate(rows["n"].to_list())
        order = np.argsort(pairs)
        pairs, n = pairs[order], n[order]
        first = np.flatnonzero(np.diff(pairs, prepend=~pairs[0]))
        pairs, n = pairs[first], np.add.reduceat(n, first, dtype=np.int64)
        side, words = pairs & ((1 << SIDE_BITS) - 1), pairs >> SIDE_BITS
        first = np.flatnonzero(np.diff(words, prepend=~words[0]))
        sizes = np.diff(first, append=len(words))
        low = words[first] & ((1 << (64 - SIDE_BITS)) - 1)
        ids = (np.array([key[0]], np.uint64) << np.uint64(64 - bits)).view(np.int64) | low
        total, old = np.add.reduceat(np.where(side >= CLASSES, n, 0), first), seed.classes(ids)
        best = np.empty(len(ids), np.int64)
        for a in range(0, len(ids), 1000):
            b = min(a + 1000, len(ids))
            cells = slice(first[a], first[b - 1] + sizes[b - 1])
            gains = np.add.reduceat(gain(side[cells], n[cells], np.repeat(old[a:b], sizes[a:b])), first[a:b] - first[a], axis=0)
            for every in (SIDES, SIDES + 1):
                gains -= gain(np.full(b - a, every), total[a:b], old[a:b])
            best[a:b] = gains.argmax(axis=1)
        return pd.DataFrame({"id": ids, "cls": seed.classes(ids, best)})

    return count_neighbours(docs, seed, bits).groupBy("part").applyInPandas(choose, "id long, cls int")


def _others(ids: np.ndarray, cls: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
    """The places of words with class -1, with the classes before and after, from the words of texts in turn."""
    at = np.flatnonzero(cls < 0)  # never a text's last, which is its end
    of = np.searchsorted(np.cumsum(sizes), at, side="right")
    return pd.DataFrame({"row": rows[of], "place": at - (np.cumsum(sizes) - sizes)[of], "id": ids[at], "before": cls[at - 1], "after": cls[at + 1]})


def _with_classes(places: DataFrame, words: DataFrame, unseen: Column) -> DataFrame:
    """``places`` with ``n`` and ``cls`` of their words, and ``before`` also where another such word stands there."""
    found = places.join(words.select("id", "n", "cls"), "id", "left").withColumn("cls", F.coalesce("cls", unseen))
    previous = F.lag("cls").over(Window.partitionBy("row").orderBy("place"))
    return found.withColumn("before", F.when(F.col("before") < 0, previous).otherwise(F.col("before")))


def class_bigrams(docs: DataFrame, words: DataFrame, known: pd.DataFrame) -> np.ndarray:
    """How often each class follows each other one; ``known`` are the rows of ``words`` to look up while reading."""
    shared = docs.sparkSession.sparkContext.broadcast((known["id"].to_numpy(), np.append(known["cls"], -1)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, classes = pd.Index(shared.value[0]), shared.value[1]
        pairs = np.zeros(CLASSES * CLASSES, np.int64)
        for block in blocks(batches):
            ids, sizes = read_ids(block["text"])
            cls = classes[number.get_indexer(ids)]
            before = np.roll(cls, 1)
            both = (cls >= 0) & (before >= 0)
            pairs += np.bincount(before[both] * CLASSES + cls[both], minlength=len(pairs))
            yield _others(ids, cls, block["row"].to_numpy(), sizes).assign(times=1)
        cells = np.flatnonzero(pairs)
        yield pd.DataFrame({"row": -1 - cells, "place": -1, "id": cells, "before": cells // CLASSES, "after": cells % CLASSES, "times": pairs[cells]})

    rows = texts(docs).select("text", F.monotonically_increasing_id().alias("row"))
    places = rows.mapInPandas(count, "row long, place int, id long, before int, after int, times long")
    found = _with_classes(places, words, F.lit(None).cast("int"))

    def pair(one: str, two: str) -> Column:
        return F.struct(F.col(one).alias("one"), F.col(two).alias("two"))

    pairs = F.when(F.col("place") < 0, F.array(pair("before", "after"))).otherwise(F.array(pair("before", "cls"), pair("cls", "after")))
    sums = (found.select(F.explode(pairs).alias("pair"), "times").where("pair.two >= 0")
            .groupBy("pair.one", "pair.two").agg(F.sum("times").alias("n")).toPandas())
    between = np.zeros((CLASSES, CLASSES))
    between[sums["one"].astype(int), sums["two"].astype(int)] = sums["n"]
    return between


@dataclass
class Model:
    """Everything of bounded size that scoring needs; ``words`` is the table of all words."""

    words: DataFrame            # word, id, n, cls
    known: pd.DataFrame         # its rows for the end and the frequent words
    endings: np.ndarray         # class of a word never seen, by its ending
    steps: np.ndarray           # log10 P(class | class before)
    tokens: int
    distinct: int
    discount: float
    class_tokens: np.ndarray
    class_words: np.ndarray

    def base(self, n: np.ndarray) -> np.ndarray:
        return np.log10((n + 1) / (self.tokens + self.distinct + 1))

    def in_class(self, n: np.ndarray, cls: np.ndarray) -> np.ndarray:
        """log10 P(word | its class) of a word seen ``n`` times; all unseen ones together have what is discounted."""
        mass = np.where(n > 0, n - self.discount, self.discount * self.class_words[cls])
        return np.log10(mass / self.class_tokens[cls])


def train(docs: DataFrame) -> Model:
    """Learn a model from all texts of ``docs``; an empty table gives one that knows nothing but ends."""
    counts = written(count_words(docs), "word-counts")
    frequent = counts.orderBy(F.desc("n"), "word").limit(UNIT_WORDS - 1).collect()
    seed = seed_classes(docs, [bytes(r.word) for r in frequent])
    words = written(counts.join(best_classes(docs, seed, counts.count()), "id").select("word", "id", "n", "cls"), "word-classes")
    known = frequent_words(words, KNOWN_WORDS)
    if END not in set(known["word"]):
        end = words.where(F.col("word") == F.lit(END)).first()
        known = pd.concat([known, pd.DataFrame({"word": [END], "id": [END_ID], "n": [end.n if end else 0], "cls": [seed.end]})], ignore_index=True)
    known = known.astype({"id": np.int64, "n": np.int64, "cls": np.int64})
    between = class_bigrams(docs, words, known)

    sums = (words.groupBy("cls", _bucket_of(F.col("word")).alias("ending"))
            .agg(F.sum("n").alias("n"), F.count("*").alias("words"), F.count_if(F.col("n") == 1).alias("once"),
                 F.count_if(F.col("n") == 2).alias("twice")).toPandas().astype(np.int64))
    tokens, distinct = (np.bincount(sums["cls"], sums[x], CLASSES) for x in ("n", "words"))
    # A word never seen is most like those seen once.
    alike = np.zeros((ENDINGS, CLASSES))
    alike[sums["ending"], sums["cls"]] = sums["once"]
    endings = np.where(alike.any(axis=1), alike.argmax(axis=1), seed.endings)
    once, twice = int(sums["once"].sum()), int(sums["twice"].sum())
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    share = (tokens + 1) / (tokens.sum() + CLASSES)
    weight = 5.0
    steps = np.log10((between + weight * share) / (between.sum(axis=1, keepdims=True) + weight))
    return Model(words, known, endings, steps, int(tokens.sum()), int(distinct.sum()), discount, np.maximum(tokens, 1), np.maximum(distinct, 1))


def _bucket_of(word: Column) -> Column:
    return (F.crc32(F.substring(word, -3, 3)) % ENDINGS).cast("int")


def _listed(values: np.ndarray, at: Column) -> Column:
    return F.get(F.expr(f"array({', '.join(f'{x!r}D' for x in values.ravel().tolist())})"), at)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 of the text's probability), one row per row of ``docs``.

    The end of a text counts as a token, so a null or empty text has one.
    ``base_score`` is that of a unigram model with one added to each count.
    """
    rows = texts(docs).withColumn("row", F.monotonically_increasing_id())
    id_type = rows.schema["doc_id"].dataType.simpleString()
    n, cls = model.known["n"].to_numpy(), model.known["cls"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((
        model.known["id"].to_numpy(), np.append(cls, -1), np.append(n > 0, False), np.append(model.base(n), 0), np.append(model.in_class(n, cls), 0), model.steps))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, classes, seen, base, inside, steps = shared.value
        number = pd.Index(known)
        for block in blocks(batches):
            ids, sizes = read_ids(block["text"])
            at = number.get_indexer(ids)
            cls = classes[at]
            before = np.roll(cls, 1)
            step = np.where((cls >= 0) & (before >= 0), steps[before, cls], 0)
            first, rows = np.cumsum(sizes) - sizes, block["row"].to_numpy()
            # Whole texts have an id only to spread them over the join.
            yield pd.DataFrame({
                "row": rows, "place": -1, "id": rows, "before": 0, "after": 0, "doc_id": block["doc_id"].values, "n_tokens": sizes,
                "n_known": np.add.reduceat(seen[at], first, dtype=np.int64), "base_score": np.add.reduceat(base[at], first),
                "score": np.add.reduceat(inside[at] + step, first)})
            others = _others(ids, cls, rows, sizes)
            yield others.assign(doc_id=pd.Series([None] * len(others), dtype=object), n_tokens=0, n_known=0, base_score=0.0, score=0.0)

    schema = (f"row long, place int, id long, before int, after int, doc_id {id_type}, "
              "n_tokens long, n_known long, base_score double, score double")
    unseen = F.get(F.array(*[F.lit(int(x)) for x in model.endings]), F.pmod(F.col("id"), F.lit(ENDINGS)).cast("int"))
    found = _with_classes(rows.select("row", "doc_id", "text").mapInPandas(read, schema), model.words, unseen)
    n, cls = F.coalesce("n", F.lit(0)), F.col("cls")
    mass = F.when(n > 0, n - model.discount).otherwise(_listed(model.class_words, cls) * model.discount)
    steps = (_listed(model.steps, F.col("before") * CLASSES + cls)
             + F.when(F.col("after") >= 0, _listed(model.steps, cls * CLASSES + F.col("after"))).otherwise(0.0))
    more = {"n_known": F.when(n > 0, 1).otherwise(0), "base_score": F.log10((n + 1) / float(model.tokens + model.distinct + 1)),
            "score": F.log10(mass / _listed(model.class_tokens, cls)) + steps}
    sums = {x: F.sum(F.when(F.col("place") < 0, F.col(x)).otherwise(value)) for x, value in more.items()}
    return (found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
                                     sums["n_known"].alias("n_known"), sums["base_score"].alias("base_score"), sums["score"].alias("score"))
            .drop("row"))


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that never saw a seventh of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    model = train(docs.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
