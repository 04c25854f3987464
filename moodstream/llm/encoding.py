"""Token ids of whole texts, with repeated words encoded once per worker.

A byte-level BPE tokenizer that splits text by its built-in pattern never joins
characters across some places, such as the start of a word and the space before
it. Texts are cut there and each part is encoded alone. Words repeat, so most
parts are found in a dictionary. Other tokenizers, and texts with special
strings, are encoded whole. The ids are the library's own either way.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

MAX_PARTS = 500_000  # in each of two dictionaries, together about 200 MB
KEPT_LENGTH = 64  # longer parts, as in scripts without spaces, seldom recur
BLOCK = 8_000_000  # characters encoded together; their different parts are looked up once

# Classes of UTF-8 bytes. Bytes outside them only make parts longer.
_BYTES = np.arange(256)
VISIBLE = (_BYTES > 32) & (_BYTES < 127)
LETTER = np.isin(_BYTES | 32, np.arange(ord("a"), ord("z") + 1)) & VISIBLE
OTHER_ASCII = (_BYTES < 128) & ~LETTER
LETTER_LEADS = np.isin(_BYTES, [*range(0xC3, 0xC9), 0xD0, 0xD1])  # of Latin and Cyrillic letters, and of two signs that end in 0x97 and 0xB7
NO_SPACE = VISIBLE | (_BYTES >= 0xC3) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3])  # begins no white space of any kind

_encoders: dict[str, "Encoder"] = {}


def read_definition(path: str) -> str:
    """The tokenizer's JSON file; a few MB whatever the corpus, so it can be broadcast."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def version_of(definition: str) -> str:
    return hashlib.sha256(definition.encode()).hexdigest()


def encoder_for(definition: str) -> "Encoder":
    """This worker's encoder for a definition; reused by its later tasks."""
    version = version_of(definition)
    if version not in _encoders:
        _encoders[version] = Encoder(definition)
    return _encoders[version]


class Encoder:
    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(definition)
        split = parsed.get("pre_tokenizer") or {}
        self.by_parts = (parsed.get("normalizer") is None and split.get("type") == "ByteLevel"
                         and split.get("use_regex", True) and not split.get("add_prefix_space", True)
                         and not parsed["model"].get("dropout"))
        self.special = [x["content"] for x in parsed.get("added_tokens") or ()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def ids_of(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit numbers."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)

    def _block(self, texts: list[str]) -> Iterator[bytes]:
        whole = [not self.by_parts or any(x in text for x in self.special) for text in texts]
        by_parts = iter(self._by_parts([text for text, alone in zip(texts, whole) if not alone]))
        for text, alone in zip(texts, whole):
            yield self._encode([text])[0] if alone else next(by_parts)

    def _by_parts(self, texts: list[str]) -> list[bytes]:
        """Look up each different part of all ``texts`` once, and join the ids of each text's parts."""
        encoded = [x.encode() for x in texts]
        data, ends = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
        bounds = part_bounds(np.frombuffer(data, np.uint8), ends)
        parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        ids = pa.array(self._look_up(parts.dictionary.to_pylist()), pa.large_binary()).take(parts.indices)
        _, offsets, joined = ids.buffers()
        cuts = np.frombuffer(offsets, np.int64)[np.searchsorted(bounds, ends)].tolist()
        return [joined[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]

    def _look_up(self, parts: list[str]) -> list[bytes]:
        """The ids of different parts; only new ones are encoded."""
        if len(self.known) > MAX_PARTS:  # parts that still occur come back from the older dictionary
            self.older, self.known = self.known, {}
        found = [self.known.get(x) or self.older.get(x) for x in parts]
        new = [x for x, y in zip(parts, found) if y is None]
        encoded = dict(zip(new, self._encode(new)))
        found = [y or encoded[x] for x, y in zip(parts, found)]
        self.known.update((x, y) for x, y in zip(parts, found) if len(x) <= KEPT_LENGTH)
        return found

    def ids(self, text: str) -> bytes:
        return next(self.ids_of([text]))


def part_bounds(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where parts that can be encoded alone begin in the UTF-8 bytes of several texts, and the end.

    A part begins at each text, after a letter that no letter follows, at white
    space after a visible character, and at the last white space before a word.
    ``ends`` has 0 and the end of each text.
    """
    blank = (data == ord(" ")) | (data == ord("\n"))
    letter, word = LETTER[data], NO_SPACE[data]
    letter[1:] |= LETTER_LEADS[data[:-1]] & (data[1:] != 0x97) & (data[1:] != 0xB7)
    word[ends[ends < len(data)]] = False  # the next text's first word does not follow this text's last space
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = letter[:-1] & OTHER_ASCII[data[1:]] | VISIBLE[data[:-1]] & blank[1:]
    begins[:-2] |= blank[:-1] & word[1:]
    begins[ends] = True
    return np.flatnonzero(begins)
