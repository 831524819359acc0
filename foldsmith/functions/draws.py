"""Deterministic random values, generated by hashing a seed and a row's key.

Unlike ``rand()``, the values are stable across row reordering, repartitioning and recomputation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, xxhash64

_MANTISSA_BITS = 53


def random_key(salt: str, seed: int | Column, *key_cols: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer column. Different salts give independent values."""
    return xxhash64(lit(salt), lit(seed), *key_cols)


def uniform(*exprs: str) -> str:
    """Build SQL that hashes the SQL expressions ``exprs``, typically a key and an index, to a double in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({', '.join(exprs)}), {64 - _MANTISSA_BITS}) / {2**_MANTISSA_BITS}D)"


def random_uniform_per_row(salt: str, seed: int) -> Column:
    """Return a uniform double in [0, 1) for each ``row_id``."""
    return expr(uniform(f"xxhash64('{salt}', {seed}, row_id)"))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit values, for sampling within a task."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
