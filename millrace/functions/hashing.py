"""Deterministic hash codes and random values that depend only on their keys, not on row order or partitioning."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)


def category_code(column: str, modulus: int | None = None) -> Column:
    """Hash each value of a column, including null, to a stable, non-null code."""
    code = xxhash64(lit(column), col(column).isNull(), col(column))
    return pmod(code, lit(modulus)) if modulus else code


def draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash per key. Different salts give independent values."""
    return xxhash64(lit(seed), lit(salt), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform sample per key from the open interval (0, 1)."""
    return (shiftrightunsigned(draw(seed, salt, *keys), 24) + 0.5) / 2**40


def standard_normal(seed: int, *keys: Column | str) -> Column:
    """Return a standard normal sample per key using the Box-Muller transform. Its magnitude never exceeds 7.6."""
    radius = sqrt(-2 * log(uniform(seed, "radius", *keys)))
    return radius * cos(2 * math.pi * uniform(seed, "angle", *keys))
