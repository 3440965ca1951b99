"""Strict date and timestamp parsing.

Dates arrive as text.  Only exact ``YYYY-MM-DD`` forming a real calendar date is
a date; a timestamp is that date optionally followed by ``THH:MM:SS`` and an
optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset.  Anything else is NULL, never an
error, so one bad value cannot fail a job.  Offsets are written out before
parsing, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """The date written as exactly ``YYYY-MM-DD``, else NULL."""
    c = _as_col(c)
    return F.when(c.rlike(DATE_PATTERN), F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")))


def is_strict_date(c: Column | str) -> Column:
    """True when the text is a strict date; false (never NULL) otherwise."""
    return F.coalesce(strict_date(c).isNotNull(), F.lit(False))


def leading_date(c: Column | str) -> Column:
    """The date in the first ten characters, when they form a strict date."""
    return strict_date(F.substring(_as_col(c), 1, 10))


def received_month(c: Column | str) -> Column:
    """``YYYY-MM`` of the leading date, NULL when there is none."""
    c = _as_col(c)
    return F.when(leading_date(c).isNotNull(), F.substring(c, 1, 7))


def iso_instant(c: Column | str) -> Column:
    """The UTC instant of a strict ISO timestamp text, else NULL.

    No offset means UTC and a bare date means midnight.
    """
    c = _as_col(c)
    n = F.length(c)
    normalised = (
        F.when(n == 10, F.concat(c, F.lit("T00:00:00Z")))
        .when(n == 19, F.concat(c, F.lit("Z")))
        .otherwise(c)
    )
    return F.when(
        c.rlike(TIMESTAMP_PATTERN),
        F.call_function("try_to_timestamp", normalised, F.lit(_INSTANT_FORMAT)),
    )


def conforms_to_timestamp(c: Column | str) -> Column:
    """True when a present value reads as an ISO timestamp (NULL stays NULL)."""
    c = _as_col(c)
    return F.when(c.isNotNull(), iso_instant(c).isNotNull())


def iso_text(c: Column | str) -> Column:
    """A date written ``YYYY-MM-DD``."""
    return F.date_format(_as_col(c), "yyyy-MM-dd")
