"""Distances between a row and a prototype, both given as one expression per dimension."""

from collections.abc import Iterable


def squared_euclidean(row: Iterable[str], prototype: Iterable[str]) -> str:
    """Return the sum of squared differences."""
    return " + ".join(
        f"({a} - {b}) * ({a} - {b})" for a, b in zip(row, prototype, strict=True)
    )


def mismatch_count(row: Iterable[str], prototype: Iterable[str]) -> str:
    """Return the Hamming distance, comparing values as strings with null-safe equality."""
    return " + ".join(
        f"int(NOT string({a}) <=> string({b}))"
        for a, b in zip(row, prototype, strict=True)
    )


def unpack_prototypes(column: str, n_prototypes: int, n_dims: int) -> list[list[str]]:
    """Return element expressions for each prototype in a flat array; null if out of bounds."""
    return [
        [f"get({column}, {prototype_idx * n_dims + i})" for i in range(n_dims)]
        for prototype_idx in range(n_prototypes)
    ]
