"""Stretches of words that repeat with a period, found in grammar-compressed texts.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new symbol
until no pair occurs twice; what is left is paired up into one tree. A run lies
across the middle of the smallest symbol that holds all of it. So each symbol is
searched once, at one of its places, for runs across its middle, and these are
carried over to its other places. Parts of one run are then merged.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.inputs import texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WALL = "\0"  # stands for a word that no run can hold
Run = tuple[int, int, int]  # start, length, period
# A symbol's places in the text; its middle and end at the first of them.
Symbol = tuple[list[int], int, int]


def symbols(text: str) -> Iterator[Symbol]:
    """The Re-Pair symbols of ``text`` (one character a word), none across a wall."""
    size = len(text)
    name = [ord(c) for c in text] + [0]  # of the symbol that starts here
    end = list(range(1, size + 2))
    start = list(range(-1, size + 1))  # of the symbol that ends here
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i in range(size - 1):
        if name[i] and name[i + 1]:
            places[name[i], name[i + 1]].append(i)
    queue = [(-len(found), pair) for pair, found in places.items() if len(found) > 1]
    heapify(queue)
    new = 0x110000

    def join(i: int) -> None:
        middle = end[i]
        name[i], name[middle], end[i], start[end[middle]] = new, 0, end[middle], i

    while queue:
        expected, pair = heappop(queue)
        found, free = [], 0
        for i in places.pop(pair):
            if i >= free and name[i] == pair[0] and name[end[i]] == pair[1]:
                found.append(i)
                free = end[end[i]]
        if len(found) < 2:
            continue
        if len(found) < -expected:  # other pairs took some of its places
            places[pair] = found
            heappush(queue, (-len(found), pair))
            continue
        new += 1
        yield found, end[found[0]], end[end[found[0]]]
        fresh = defaultdict(list)
        for i in found:
            join(i)
            before, after = start[i], end[i]
            if before >= 0 and name[before]:
                fresh[name[before], new].append(before)
            if name[after]:
                fresh[new, name[after]].append(i)
        for pair, found in fresh.items():
            if len(found) > 1:
                places[pair] = found
                heappush(queue, (-len(found), pair))

    new += 1
    left = [i for i in range(size) if name[i]]
    while left:
        above = []
        k = 0
        while k < len(left):
            i = left[k]
            if k + 1 < len(left) and left[k + 1] == end[i]:
                yield [i], end[i], end[end[i]]
                join(i)
                k += 1
            above.append(i)
            k += 1
        left = above if len(above) < len(left) else []


def _alike(text: str, i: int, j: int, most: int, way: int) -> int:
    """How many characters, ``most`` at most, agree from ``i`` and ``j`` on (``way`` 1) or before them (-1)."""
    n, step = 0, 1
    while n < most:
        step = min(step, most - n)
        a, b = (i + n, j + n) if way == 1 else (i - n - step, j - n - step)
        if text[a:a + step] == text[b:b + step]:
            n += step
            step *= 2
        elif step == 1:
            break
        else:
            step //= 2
    return n


def runs_across(text: str, low: int, middle: int, high: int, min_length: int, min_repeats: int) -> set[Run]:
    """Runs of ``text[low:high]`` with characters on both sides of ``middle``.

    A block no shorter than the period first returns after exactly one period.
    For periods above half a block's size, a run of four periods holds one of
    five blocks at or before the middle together with its return.
    """
    found: set[Run] = set()
    size, longest = 1, (high - low) // min_repeats
    while size < 2 * longest:
        for back in range(0, 2 * size + 1, max(1, size // 2)):
            at = middle - back
            if at < low:
                break
            again = text.find(text[at:at + size], at + 1, min(high, at + 2 * size))
            period = again - at
            if again < 0 or 2 * period <= size:
                continue
            first = at - _alike(text, at, again, at - low, -1)
            last = again + _alike(text, at, again, high - again, 1)
            if first < middle < last and last - first >= max(min_length, min_repeats * period):
                found.add((first, last - first, period))
        size *= 2
    return found


def _suspects(words: list[str], min_length: int, min_repeats: int) -> str:
    """The text as one character a word, with walls for words outside every run.

    Each word of a run occurs ``min_repeats`` times, and each few words in a row return one period on.
    """
    common = [w for w, n in Counter(words).items() if n >= min_repeats]
    code = {w: chr(k) for k, w in enumerate(common, 1)}
    text = "".join([code.get(w, WALL) for w in words])
    few = min(max(min_length, min_repeats * q) - q for q in range(1, min_length + 1))
    stretches = [m.span() for m in re.finditer(f"[^{WALL}]{{{min_length},}}", text)]
    seen = Counter(text[i:i + few] for a, b in stretches for i in range(a, b - few + 1))
    out, done = [], 0
    for a, b in stretches:
        for i in range(a, b - few + 1):
            if seen[text[i:i + few]] > 1:
                out.append(WALL * (i - done) + text[max(i, done):i + few])
                done = i + few
    return "".join(out)


def find_runs(words: list[str], min_length: int = 6, min_repeats: int = 4) -> list[Run]:
    """Every stretch of ``min_length`` words or more that repeats its smallest period at least
    ``min_repeats`` (4 or more) times and goes no further, by start, then period."""
    if min_repeats < 4:
        raise ValueError("min_repeats is 4 or more")
    text = _suspects(words, min_length, min_repeats)
    parts = defaultdict(list)
    for places, middle, end in symbols(text):
        if end - places[0] >= min_length:
            for start, length, period in runs_across(text, places[0], middle, end, min_length, min_repeats):
                parts[period] += [(start - places[0] + i, length) for i in places]
    runs = []
    for period, found in parts.items():
        start = end = -1
        for at, length in sorted(found):
            if start >= 0 and at + period <= end:
                end = max(end, at + length)
                continue
            if start >= 0:
                runs.append((start, end - start, period))
            start, end = at, at + length
        runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[str], runs: list[Run]) -> str:
    """The words joined by one space, of each run only its first period."""
    kept, done = [], 0
    for a, b in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:a]
        done = max(done, b)
    return " ".join(kept + words[done:])


def periodic_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """doc_id, n_words, runs (array of start, length, period in words) and collapsed (the text
    with one period of each run), one row per row of ``docs``.

    A null, empty or blank text has no words, no runs and an empty ``collapsed``. Repeated
    ids and texts stay apart; an empty table gives an empty one. Only ``doc_id`` and ``text``
    are used. Time grows little faster than a text's length, and a text is held by one task.
    A text in which more than 1.1 million different words occur ``min_repeats`` times each raises an error.
    """
    docs = texts(docs)
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, runs, collapsed = [], [], []
            for text in batch.column("text").to_pylist():
                words = WORD.findall(text)
                found = find_runs(words, min_length, min_repeats)
                n_words.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                collapsed.append(collapse(words, found))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(runs, run_type), pa.array(collapsed, pa.string())],
                                             ["doc_id", "n_words", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(search, f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """Each document's run with most repeats (ties: first start, then shortest period) and digests of its runs and collapsed text.

    ``found`` is a result of ``periodic_runs``. Without runs the run's columns are null.
    """
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("repeats"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
