"""Row and column selections used by validation: missing rows, the keyed sample,
and the split of a table into accepted and rejected columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeline.contract import KEY, REJECTED_MESSAGE
from intakeline.functions.columns import col
from intakeline.functions.keys import SAMPLE_FRACTION, SAMPLE_SEED, in_keyed_sample


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` (matched exactly) is SQL NULL."""
    if column not in df.columns:
        raise ValueError(f"no column named {column!r}")
    return df.where(col(column).isNull())


def sample_rows(df: DataFrame, key: str = KEY, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """The keyed sample: every row of a key whose hash falls under the cut-off."""
    return df.where(in_keyed_sample(col(key), fraction, seed))


def rejected_columns(df: DataFrame, rejected: list[str], message: str = REJECTED_MESSAGE) -> DataFrame:
    """Every row with only the rejected columns, in input order, plus ``error_msg``.

    Names absent from ``df`` are skipped.
    """
    wanted = set(rejected)
    keep = [c for c in df.columns if c in wanted]
    return df.select(*[col(c) for c in keep], F.lit(message).alias("error_msg"))


def accepted_columns(df: DataFrame, accepted: list[str]) -> DataFrame:
    """Every row with only the accepted columns, in input order."""
    wanted = set(accepted)
    return df.select(*[col(c) for c in df.columns if c in wanted])


def split_by_verdict(verdict_rows: list, keep_key: bool = False) -> tuple[list[str], list[str]]:
    """Accepted and rejected column names from collected verdict rows.

    The key is rejected unless ``keep_key`` is set, in which case it is on both
    sides so the two outputs can be joined back.
    """
    accepted = [r["column_name"] for r in verdict_rows if r["verdict"] == "keep"]
    rejected = [r["column_name"] for r in verdict_rows if r["verdict"] != "keep"]
    if keep_key and KEY in rejected:
        accepted = [KEY] + accepted
    return accepted, rejected
