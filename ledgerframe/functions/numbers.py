"""Integer conversions with explicit, session-independent overflow errors.

Spark's casts change meaning with ``spark.sql.ansi.enabled`` (wrap-around or
truncation when it is off).  These helpers guard every cast with a range or
pattern check and raise an error for out-of-range values, so results do not
depend on the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SMALLINT_MIN = -32768
SMALLINT_MAX = 32767
# Decimal integer text: optional surrounding white space and sign, then digits.
INT_TEXT_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def smallint_in_range(c: Column | str) -> Column:
    """True for NULL or a value that fits 16 bits."""
    c = _col(c)
    return c.isNull() | c.between(SMALLINT_MIN, SMALLINT_MAX)


def narrow_to_smallint(c: Column | str, label: str) -> Column:
    """32-bit to 16-bit; an out-of-range value fails the query."""
    c = _col(c)
    return (
        F.when(smallint_in_range(c), c.cast("smallint"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{label} out of 16-bit range: "), c.cast("string"))).cast("smallint"))
    )


def widen_to_bigint(c: Column | str) -> Column:
    """32-bit to 64-bit, sign kept."""
    return _col(c).cast("bigint")


def try_parse_int(c: Column | str) -> Column:
    """Parse decimal integer text to 32 bits, NULL when it is not valid."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT_PATTERN), c.try_cast("int"))


def int_text_is_valid(c: Column | str) -> Column:
    """True for NULL or text that parses as a 32-bit integer."""
    c = _col(c)
    return c.isNull() | try_parse_int(c).isNotNull()


def parse_int(c: Column | str, label: str) -> Column:
    """Decimal text to a 32-bit integer; empty, fractional, other text or overflow fails."""
    c = _col(c)
    parsed = try_parse_int(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"unparseable integer in {label}: '"), c, F.lit("'"))).cast("int"))
    )


def strip_prefix(c: Column | str, n: int = 6) -> Column:
    """Drop the first ``n`` characters whatever they are; shorter text becomes empty."""
    return F.substring(_col(c), n + 1, 2147483647)
