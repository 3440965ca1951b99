"""Keyed, reproducible row selection.

A row's fate depends only on its key: the first eight lower-case hex digits of
``md5(seed + ':' + key)`` are compared with a cut-off as text.  The rule does not
depend on order, partitioning or the number of executors, so every copy of a key
lands on the same side and a rerun picks the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.1
HOLDOUT_FRACTION = 0.2


def key_hex8(key: Column | str, seed: int = SAMPLE_SEED) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 8)


def cutoff(fraction: float) -> str:
    """Eight hex digits below which a uniform hash falls with probability ``fraction``.

    0.1 gives '1999999a' and 0.2 gives '33333333'.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    value = min(int(round(fraction * 0x100000000)), 0xFFFFFFFF)
    if fraction == 1.0:
        return "g"  # above every hex digit: keep all rows
    return f"{value:08x}"


def in_keyed_sample(key: Column | str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> Column:
    return key_hex8(key, seed) < F.lit(cutoff(fraction))


def is_held_out(key: Column | str, fraction: float = HOLDOUT_FRACTION, seed: int = SAMPLE_SEED) -> Column:
    return key_hex8(key, seed) < F.lit(cutoff(fraction))
