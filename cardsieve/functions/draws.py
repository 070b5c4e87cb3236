"""Deterministic pseudorandom values derived from a seed and a row ID.

``rand(seed)`` depends on partitioning, so a task retry or table rewrite could sample different
rows. Hashing the ID avoids this. Each salt produces an independent random stream.
"""

SEED = 42


def random_key(id_expr: str, salt: str, seed: int = SEED) -> str:
    """Return SQL for a uniform 64-bit key. The hash is a bijection on single bigint IDs, so their keys never collide."""
    return f"xxhash64('{salt}', {int(seed)}L, {id_expr})"


def random_fraction(id_expr: str, salt: str, seed: int = SEED) -> str:
    """Return SQL for a uniform double in [0, 1)."""
    return f"(shiftrightunsigned({random_key(id_expr, salt, seed)}, 11) / {2**53}D)"


def random_index(id_expr: str, size: int | str, salt: str, seed: int = SEED) -> str:
    """Return SQL for a uniform integer in [0, size)."""
    return f"pmod({random_key(id_expr, salt, seed)}, {size})"
