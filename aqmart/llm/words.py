"""Words of many texts at once, as numpy arrays.

A record batch of texts arrives as one byte buffer. Words (runs of bytes other
than ASCII white space) are found and hashed over the whole buffer without a
Python object per word: with ``S`` the running sum of ``value(byte) * P**position``
modulo 2**64, the hash of a word is ``(S[end] - S[start]) * P**-start``, which
does not depend on where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are worked on in groups of about this many bytes, to bound memory.
GROUP_BYTES = 1 << 20
#: Spark hands texts to Python in batches of about this many bytes. By default it fills
#: 64 MB first, which each task then holds on both sides.
BATCH_BYTES = 4 << 20

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(WHITE_SPACE)] = False
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_FOLDED_VALUES = _VALUES[_FOLD]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``P**i`` and ``P**-i`` for i up to n, modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n + n // 4 + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``; empty ranges give 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """Hashes of byte ranges of ``data``; equal ranges have equal ones."""
    up, down = powers(len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[: len(data)], dtype=np.uint64)])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """``data``: all bytes; ``offsets``: where each text starts and the last ends;
    ``starts``, ``ends``: byte range of each word; ``bounds``: word range of each text."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
        return text_hashes(self.data, starts, ends, _FOLDED_VALUES if fold_case else _VALUES)

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        return self.range_hashes(self.starts, self.ends, fold_case)

    def texts_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.bounds))


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and the offsets of its values."""
    wide = pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(column: pa.Array, in_word: np.ndarray = _IN_WORD) -> Words:
    """The words of a binary column; ``in_word`` says of each byte whether it belongs to one."""
    data, offsets = byte_view(column)
    inside = in_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``GROUP_BYTES`` of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = byte_view(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + GROUP_BYTES))
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def as_bytes(docs: DataFrame, *columns: str, text_col: str = "text") -> DataFrame:
    """The named columns and the text as bytes, called ``content``; a null text is empty.

    Bounds the batches of the session at ``BATCH_BYTES``.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    content = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.select(*columns, content.alias("content"))
