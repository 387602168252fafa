"""Words of Arrow text columns as numpy arrays, and results kept in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nodepulse import config

# White space between words: tab to carriage return, and the blank.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

# A word's hash is a polynomial over random 64-bit codes of its bytes, so that one
# running sum over a block gives the hashes of all its words.
CODES = np.random.default_rng(2).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 20

ROWS = 1000  # handed to a Python worker at once; Spark's 10,000 texts take tens of MB on both sides


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


UP, DOWN = powers(BASE, BLOCK), powers(pow(BASE, -1, 2**64), BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about ``size`` bytes; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's first position in them, with the end last."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every lower-cased word, and the number of words of each text."""
    word = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(SPACE[data], out=word[1:-1])
    first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]  # no word runs from one text into the next
    first[cuts], last[cuts - 1] = word[cuts + 1], word[cuts]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        to = max(done + 1, int(np.searchsorted(ends, low + BLOCK, side="right")))
        up, down = UP, DOWN
        if (n := ends[to - 1] - low) > BLOCK:  # a single word longer than a block
            up, down = powers(BASE, n), DOWN
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(CODES[LOWER[data[low : low + n]]] * up[:n], out=total[1:])
        at = starts[done:to] - low
        hashes[done:to] = (total[ends[done:to] - low] - total[at]) * down[at]
        done = to
    return mix(hashes), starts, ends, np.diff(np.searchsorted(starts, bounds))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key once, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class Tally:
    """Counts of 64-bit keys, handed on whenever ``limit`` distinct ones are held."""

    def __init__(self, limit: int = 1 << 20):
        self.limit, self.held, self.keys, self.counts = limit, 0, [], []

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.held += len(keys)
        if self.held > 2 * self.limit:
            keys, counts = summed(np.concatenate(self.keys), np.concatenate(self.counts))
            self.keys, self.counts, self.held = [keys], [counts], len(keys)
            if self.held > self.limit:
                yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.keys:
            keys, counts = summed(np.concatenate(self.keys), np.concatenate(self.counts))
            for i in range(0, len(keys), 1 << 17):
                part = [keys[i : i + (1 << 17)].view(np.int64), counts[i : i + (1 << 17)].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in part], names=["key", "n"])
        self.keys, self.counts, self.held = [], [], 0


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    What follows starts from the files, so a lost executor costs no recomputation
    of what led to them.
    """
    path = config.fresh_dir(df.sparkSession, name)
    with config.setting(df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS)):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
