"""Words of a batch of texts as arrays, with 64-bit rolling hashes of word sequences.

A word is a run of bytes other than space and 0x09-0x0D; those bytes never occur
inside a UTF-8 character, so the work is done on bytes for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
SPACES = " \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES.encode())] = True
_BYTE = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {x: np.ones(1, np.uint64) for x in (_BASE, _INVERSE)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64; kept for the next call."""
    if len(_powers[base]) < n:
        out = np.full(max(n, 1 << 16), base, np.uint64)
        out[0] = 1
        _powers[base] = np.cumprod(out, dtype=np.uint64)
    return _powers[base][:n]


def rolling_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of ``values[start:end]`` for every pair of bounds."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, _powers_of(_BASE, len(values)), out=total[1:])
    np.cumsum(total, out=total)
    return mix((total[end] - total[start]) * _powers_of(_INVERSE, len(values) + 1)[start]
               + (end - start).astype(np.uint64))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, or of one longer text."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for i, n in enumerate(size):
        if held and held + n > limit:
            yield first, i
            first, held = i, 0
        held += int(n)
    if first < len(size):
        yield first, len(size)


def texts_in_slices(batches: Iterable[pa.RecordBatch], limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Batches cut so that their ``text`` column stays within ``limit`` bytes, or is one longer text."""
    for batch in batches:
        for a, b in text_slices(batch.column("text"), limit):
            yield batch.slice(a, b - a)


def bounded_batches(texts: DataFrame) -> DataFrame:
    """Have Spark hand rows to Python some megabytes at a time, however long their texts are.

    It otherwise sends 10,000 rows at once, or as many as the session's limit in bytes allows.  The
    lower limit is a setting of the session and stays in force, as plans read it when they run.
    """
    conf, name = texts.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    held = conf.get(name).removesuffix("b")
    if not held.isdigit() or not 0 < int(held) <= BATCH_BYTES:
        conf.set(name, f"{BATCH_BYTES}b")
    return texts


class Words:
    """The words of several texts: byte bounds, hashes, and where each text's words begin."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
        self.bytes = data[offsets[0]:offsets[-1]]
        self.text_at = offsets - offsets[0]
        inside = ~_IS_SPACE[self.bytes]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.text_at] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        self.inside = inside
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.word_at = np.searchsorted(self.start, self.text_at)
        self.values = (_BYTE_FOLDED if fold_case else _BYTE)[self.bytes]
        self.hash = rolling_hash(self.values, self.start, self.end)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_at)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words, and where each text's runs begin."""
        per_text = np.maximum(self.counts - size + 1, 0)
        at = np.concatenate(([0], np.cumsum(per_text)))
        first = np.arange(at[-1]) + np.repeat(self.word_at[:-1] - at[:-1], per_text)
        return first, rolling_hash(self.hash, first, first + size), at


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut batches sorted by ``key`` so that no group of equal keys is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
