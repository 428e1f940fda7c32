"""Seeded hash families for Bloom filters and MinHash.

``murmur3`` is the signed 32-bit x86 MurmurHash3 of a value's UTF-16LE string form, so its sketches are compatible with
JVM services that hash a string's characters. Spark's built-in ``hash`` is not a substitute: its seed is fixed and it
handles trailing bytes differently. ``xxhash64`` runs in the JVM and is wide enough for filters above 2**32 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kinrank.functions.vectors import from_matrix

HASH_FAMILIES = ("murmur3", "xxhash64")

# The published MurmurHash3 x86-32 constants: block mixing, state update and final avalanche.
BLOCK_MULTIPLIERS = (0xCC9E2D51, 0x1B873593)
STATE_INCREMENT = 0xE6546B64
FINAL_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)


def seeded_hashes(value: Column, n_hashes: int, family: str = "murmur3") -> Column:
    """Return an array of hashes of a non-null value cast to string, using seeds 0 to ``n_hashes - 1``."""
    if n_hashes < 1:
        raise ValueError(f"n_hashes must be at least 1, not {n_hashes}")
    if family not in HASH_FAMILIES:
        raise ValueError(f"unknown hash family {family!r}; choose from {HASH_FAMILIES}")
    text = value.cast("string")
    if family == "xxhash64":
        return F.array(*[F.xxhash64(F.lit(seed), text) for seed in range(n_hashes)])

    @F.arrow_udf("array<int>")
    def murmur3(encoded: pa.Array) -> pa.Array:
        return from_matrix(_murmur3(encoded, n_hashes))

    return murmur3(F.encode(text, "UTF-16LE"))


def _murmur3(encoded: pa.Array, n_seeds: int) -> np.ndarray:
    """Hash a batch of UTF-16LE strings into one row per string and one column per seed. Duplicates are hashed once."""
    dict_encoded = encoded.fill_null(b"").dictionary_encode()
    texts = dict_encoded.dictionary.to_pylist()
    n_bytes = np.array([len(text) for text in texts], dtype=np.int64)
    n_blocks = n_bytes // 4
    # Zero-pad so that every string ends in one tail block. An all-zero tail mixes to zero and does not affect the hash.
    padded = b"".join(text + bytes(4 - len(text) % 4) for text in texts)
    blocks = (
        _rotate_left(np.frombuffer(padded, "<u4") * BLOCK_MULTIPLIERS[0], 15)
        * BLOCK_MULTIPLIERS[1]
    )
    offsets = np.cumsum(n_blocks + 1) - (n_blocks + 1)

    state = np.tile(np.arange(n_seeds, dtype=np.uint32), (len(texts), 1))
    active_rows = np.arange(len(texts))
    for block_idx in range(n_blocks.max(initial=0)):
        active_rows = active_rows[n_blocks[active_rows] > block_idx]
        mixed = state[active_rows] ^ blocks[offsets[active_rows] + block_idx, None]
        state[active_rows] = _rotate_left(mixed, 13) * 5 + STATE_INCREMENT

    state ^= (blocks[offsets + n_blocks] ^ n_bytes.astype(np.uint32))[:, None]
    state = (state ^ (state >> 16)) * FINAL_MULTIPLIERS[0]
    state = (state ^ (state >> 13)) * FINAL_MULTIPLIERS[1]
    return (state ^ (state >> 16)).view(np.int32)[dict_encoded.indices.to_numpy()]


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (32 - bits))
