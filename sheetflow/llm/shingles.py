"""Sets of hashed word shingles, and MinHash signatures of them, for whole batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE = 5
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text.

    Words are split at ASCII white space, with A-Z in lower case. A text with fewer words has
    its whole sequence as one shingle; one without words has none.
    """
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    lists = pc.ascii_split_whitespace(plain)
    coded = lists.values.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], dtype=np.uint64)
    each = hashes[coded.indices.to_numpy(zero_copy_only=False)]
    offsets = lists.offsets.to_numpy()
    rolled = np.zeros(len(each), dtype=np.uint64)
    for i in range(size):
        rolled[: len(each) - i] = mixed(rolled[: len(each) - i] + each[i:] + STEP)
    sets = []
    for a, b, blank in zip(offsets[:-1].tolist(), offsets[1:].tolist(), pc.equal(plain, "").to_pylist(), strict=True):
        if blank:
            sets.append(rolled[:0])
        elif b - a < size:
            total = np.full(1, b - a, dtype=np.uint64)
            for h in each[a:b]:
                total = mixed(total + h + STEP)
            sets.append(total)
        else:
            sets.append(np.unique(rolled[a : b - size + 1]))
    return sets


def signatures(sets: list[np.ndarray], length: int, seed: int = 5) -> np.ndarray:
    """MinHash signatures as unsigned 32-bit numbers, one row per set; empty sets get the highest number."""
    factors = np.random.default_rng(seed).integers(0, 2**63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    result = np.full((len(sets), length), 2**32 - 1, dtype=np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        flat = np.concatenate([sets[i] for i in full])
        starts = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
        for j, factor in enumerate(factors):
            result[full, j] = np.minimum.reduceat(flat * factor, starts) >> np.uint64(32)
    return result
