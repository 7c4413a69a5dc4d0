"""Vectorised word splitting and hashing of Arrow text columns.

Corpus operators that need per-word work run it in ``mapInArrow`` tasks. A
batch of texts is one contiguous byte buffer, so word boundaries, word hashes
and shingle hashes are a handful of numpy passes over that buffer instead of a
Python loop per word. Batches are cut into slices of bounded size; one text is
never cut, so a slice is larger only when a single text is.

Hashes are 64 bits wide: a position-independent polynomial over per-byte random
values, finished with a mixing step. Two different words share a hash with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handled by one numpy pass.
SLICE_BYTES = 1 << 20

_U = np.uint64
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)

BYTES = np.arange(256)
#: Words are runs of anything but ASCII white space.
NON_SPACE = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
#: Words are runs of ASCII letters, digits and non-ASCII characters; punctuation separates.
ALPHANUMERIC = (BYTES >= 0x80) | np.isin(BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below at least ``n``."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits; different salts give independent orders."""
    x = x ^ _U((salt * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) & _MASK)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


class Texts:
    """A slice of a text column: its bytes and where each text starts (``offsets``, one more than texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set ``flags`` (one per byte) in each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of runs of ``inside`` bytes, never across texts, and each text's first run."""
        n = len(inside)
        padded = np.zeros(n + 2, bool)
        padded[1:-1] = inside
        before, after = padded[:-2].copy(), padded[2:].copy()
        edges = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        before[edges] = False
        after[edges - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hash of each byte span."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
        np.cumsum(values[self.data] * _power_table(_BASE, n)[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * _power_table(_INVERSE, n + 1)[starts])


def word_hashes(texts: Texts, word_bytes: np.ndarray = NON_SPACE, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (one more than texts)."""
    starts, ends, first = texts.spans(word_bytes[texts.data])
    return texts.hashes(starts, ends, lower), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words within a text, its first word, and each text's first shingle."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(first), np.int64)
    combined = words[:n].copy()
    for i in range(1, k):
        combined *= _U(_BASE)
        combined += words[i : i + n]
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text_of[:n] == text_of[k - 1 :])
    return mix(combined[at]), at, np.searchsorted(at, first)


def repeats(values: np.ndarray) -> np.ndarray:
    """Flags of the values that occur more than once."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return twice[at] == values


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a text column into slices of about ``max_bytes``: index of the first text, and the slice. Null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield at, Texts(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def with_text_columns(df: DataFrame, fields: list[T.StructField], compute: Callable[[Texts], list], text: str = "text") -> DataFrame:
    """Append columns computed from each whole text; existing columns of these names are replaced.

    ``compute`` gets a slice of texts and returns one sequence per field. It
    runs in Arrow tasks on the partitions as they are read: no shuffle.
    """
    names = {f.name.lower() for f in fields}
    kept = df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in names])
    schema = T.StructType([*kept.schema.fields, *fields])
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        new = list(target)[-len(fields) :]
        for batch in batches:
            parts: list[list[pa.Array]] = [[] for _ in new]
            for _, texts in slices(batch.column(at)):
                for part, field, values in zip(parts, new, compute(texts), strict=True):
                    part.append(values.cast(field.type) if isinstance(values, pa.Array) else pa.array(values, field.type))
            columns = [pa.concat_arrays(p) if p else pa.array([], f.type) for p, f in zip(parts, new, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=target.names)

    return kept.mapInArrow(run, schema)
