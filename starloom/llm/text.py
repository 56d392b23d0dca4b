"""Bytes, words and batches: what the operators on documents share."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = re.compile(rb"[ \t-\r]")

#: Maps every ASCII byte that is no digit or letter to a space, and A-Z to a-z.
ALNUM = bytes(
    ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)
) + bytes(range(128, 256))


class Ids(dict):
    """Numbers words in the order in which they come up."""

    def __missing__(self, word):
        self[word] = n = len(self)
        return n


def blocks(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """The text in blocks of about ``size`` bytes, cut at white space so that no word is split."""
    start = 0
    while len(data) - start > size:
        found = _SPACE.search(data, start + size)
        end = found.start() if found else len(data)
        yield data[start:end]
        start = end
    yield data[start:]


def hashes(items, seed: int = 0) -> np.ndarray:
    """XXH64 of each byte string."""
    return np.fromiter(map(xxhash.xxh64_intdigest, items, repeat(seed)), np.uint64)


def word_hashes(data: bytes) -> np.ndarray:
    """XXH64 of each lower-cased word (a run of bytes other than ASCII white space)."""
    return np.concatenate([hashes(part.lower().split()) for part in blocks(data)])


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``size`` bytes of ``column`` each (a longer value stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each value; a null is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def free_names(taken: list[str], *names: str) -> list[str]:
    """Column names that clash with none of those taken, whatever their case."""
    used = {x.lower() for x in taken}
    return [next(x for x in ("_" * k + name for k in range(len(used) + 1)) if x.lower() not in used) for name in names]
