"""Reading document tables and hashing their text in vectorised blocks.

The helpers work on the UTF-8 bytes of Arrow string columns, a few megabytes at a time, so
that a task's memory does not depend on how many rows Spark puts into one Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 4 << 20
# White space that separates words: blank and the ASCII controls 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``max_bytes`` of text (one row at the least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, base + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets into them; null counts as empty."""
    column = pc.fill_null(pc.cast(column, pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = values + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PrefixHashes:
    """Polynomial hashes modulo 2**64 of any substring of a byte array, in constant time."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        powers[1:] = _INVERSE
        self._back = np.multiply.accumulate(powers, out=powers)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._back[starts]

    def of_width(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes, by its start."""
        return (self._sums[width:] - self._sums[:-width]) * self._back[:-width]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; words end at white space and at the end of a row."""
    word = ~_SPACE[data]
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = word[:-1]
    cuts = offsets[:-1]
    before[cuts[cuts < len(data)]] = False
    starts = np.flatnonzero(word & ~before)
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = word[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    after[last] = False
    return starts, np.flatnonzero(word & ~after) + 1


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each row's distinct ``width``-word shingles as sorted 64-bit hashes.

    A-Z count as a-z. A row with fewer words has its whole word sequence as one shingle; a
    row without words has none.
    """
    data, offsets = utf8(column)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(column)
    starts, ends = word_bounds(data, offsets)
    words = mix(PrefixHashes(_LOWER[data]).of(starts, ends) + (ends - starts).astype(np.uint64))
    first = np.searchsorted(starts, offsets)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        own = words[a:b]
        count = max(min(len(own), 1), len(own) - width + 1)
        hashes = np.zeros(count, np.uint64)
        for k in range(min(width, len(own))):
            hashes = mix(hashes * np.uint64(3) + own[k:k + count])
        sets.append(np.unique(hashes))
    return sets
