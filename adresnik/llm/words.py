"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Every function works on a chunk of texts of a few megabytes, so memory stays bounded whatever the
size of an Arrow batch; a single longer text is a chunk of its own and is processed whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII byte except digits and letters; all non-ASCII characters belong to words.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = [not chr(c).isalnum() for c in range(128)]

LINE_FEED = np.zeros(256, bool)
LINE_FEED[0x0A] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Texts:
    """Texts laid end to end: ``data`` holds their bytes, text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        return Texts(LOWER[self.data], self.offsets)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """How many of the sorted byte positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in order, in chunks of about ``chunk_bytes``; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(starts, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
        yield Texts(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


@dataclass
class Runs:
    """Maximal runs of non-separator bytes within single texts: words, or non-empty lines."""

    texts: Texts
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each text's first run, and the number of all runs at the end."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts)), self.per_text)

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        offsets = np.zeros(len(self) + 1, np.int64)
        np.cumsum(self.ends - self.starts, out=offsets[1:])
        letters = self.texts.data[self.inside]
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
        ).dictionary_encode()

    @property
    def codes(self) -> np.ndarray:
        """A number for each run, equal exactly for equal runs of this chunk."""
        return self.encoded.indices.to_numpy().astype(np.int64)

    @property
    def distinct(self) -> pa.LargeBinaryArray:
        """The run behind each code."""
        return self.encoded.dictionary


def runs(texts: Texts, separators: np.ndarray, breaks: np.ndarray | None = None) -> Runs:
    """The runs of all texts. ``breaks`` marks bytes that begin a run of their own without a separator."""
    data, offsets = texts.data, texts.offsets
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    opens[offsets[filled]] = inside[offsets[filled]]
    closes[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    if breaks is not None:
        opens |= breaks & inside
        closes[:-1] |= breaks[1:] & inside[:-1]
    return Runs(texts, inside, np.flatnonzero(opens), np.flatnonzero(closes) + 1)


def numbered(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Small numbers that are equal exactly where the values are, and how many there are."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A number for each window of consecutive codes, equal exactly for equal windows."""
    out = codes
    for k in range(1, length):
        out, _ = numbered(out[: len(codes) - k] * (codes.max(initial=0) + 1) + codes[k:])
    return out[: max(0, len(codes) - length + 1)]


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``length`` words beginning at one of the starts."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, total), -1)
    return np.cumsum(change[:-1]) > 0


def word_hashes(words: pa.LargeBinaryArray) -> np.ndarray:
    """A 64-bit number per word, the same in every process: a polynomial over all its bytes, then mixed."""
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
    data = words.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lengths, out = np.diff(offsets), np.zeros(len(words), np.uint64)
    live, k = np.flatnonzero(lengths), 0
    while len(live):
        out[live] = (out[live] + data[offsets[live] + k] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        out[live] ^= out[live] >> np.uint64(29)
        k += 1
        live = live[lengths[live] > k]
    return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that each of their bits depends on all bits given."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
