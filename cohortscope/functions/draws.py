"""Deterministic random numbers hashed from row values, independent of partitioning and row order."""

from collections.abc import Iterable

_MANTISSA_BITS = 53


def uniform(expressions: Iterable[str], seed: int) -> str:
    """Return a uniform value in [0, 1) that is stable across task retries and repartitioning."""
    hash_expr = f"xxhash64({int(seed)}L, {', '.join(expressions)})"
    return f"(shiftrightunsigned({hash_expr}, {64 - _MANTISSA_BITS}) / {2**_MANTISSA_BITS}D)"
