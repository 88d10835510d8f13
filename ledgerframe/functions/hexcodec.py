"""Strict hexadecimal text to bytes, as the legacy database's hex decoding does it.

Rules: either letter case; white space (space, tab, CR, LF) may stand before,
between or after byte pairs but never inside one; any other character or an odd
number of digits is an error.  NULL in gives NULL out.

Spark's ``unhex`` is close but not strict: it silently pads odd-length text with
a zero and returns NULL for white space.  The expressions below therefore take a
fast path (even length and ``unhex`` succeeds: the common, clean case), fall back
to a possessive regular expression for text containing white space, and raise an
error for anything else.  Everything stays inside Catalyst expressions, so the
conversion runs in whole-stage codegen with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space the decoder skips between byte pairs.
HEX_WHITESPACE = "[ \t\r\n]"
# Whole-value pattern of valid hex text (possessive quantifiers keep it linear).
STRICT_HEX_PATTERN = r"\A(?:[ \t\r\n]*+[0-9a-fA-F]{2})*+[ \t\r\n]*+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clean_fast(c: Column) -> Column:
    return ((F.length(c) % 2) == 0) & F.unhex(c).isNotNull()


def hex_is_valid(c: Column | str) -> Column:
    """True when the value is NULL or decodes under the strict hex rule."""
    c = _col(c)
    return c.isNull() | _clean_fast(c) | c.rlike(STRICT_HEX_PATTERN)


def _even_length_decode(c: Column) -> Column:
    """``unhex`` of even-length text: the bytes when every character is a hex
    digit, otherwise NULL (and NULL for odd length, which ``unhex`` would pad)."""
    return F.when((F.length(c) % 2) == 0, F.unhex(c))


def try_hex_to_binary(c: Column | str) -> Column:
    """Decode strictly; NULL for invalid text instead of an error (for reports)."""
    c = _col(c)
    return F.coalesce(
        _even_length_decode(c),
        F.when(c.rlike(STRICT_HEX_PATTERN), F.unhex(F.regexp_replace(c, HEX_WHITESPACE, ""))),
    )


def hex_to_binary(c: Column | str, label: str) -> Column:
    """Decode strictly; a non-NULL invalid value fails the query naming ``label``.

    ``coalesce`` evaluates the fast decode once and only falls through to the
    pattern test when it gives NULL (white space, a bad digit, odd length, or NULL
    input), so clean values cost one ``unhex``.
    """
    c = _col(c)
    slow = (
        F.when(c.isNull(), F.lit(None).cast("binary"))
        .when(c.rlike(STRICT_HEX_PATTERN), F.unhex(F.regexp_replace(c, HEX_WHITESPACE, "")))
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid hex in {label}: "), c)).cast("binary"))
    )
    return F.coalesce(_even_length_decode(c), slow)


def padded_hex(c: Column | str) -> Column:
    """Prefix one '0' to text of odd length (white space counts toward the length)."""
    c = _col(c)
    return F.when((F.length(c) % 2) == 1, F.concat(F.lit("0"), c)).otherwise(c)


def padded_hex_to_binary(c: Column | str, label: str) -> Column:
    """Decode text whose leading zero may have been lost (odd length gets one back)."""
    return hex_to_binary(padded_hex(c), label)


def hex_array_is_valid(c: Column | str) -> Column:
    """True when every element of the array is NULL or valid hex."""
    return F.coalesce(F.forall(_col(c), lambda x: hex_is_valid(x)), F.lit(True))


def hex_array_to_binary(c: Column | str, label: str) -> Column:
    """Decode each element in order, keeping repeats and NULL elements.

    A NULL or empty array becomes NULL: the legacy array helper started from a
    NULL accumulator and only appended when an element existed.
    """
    c = _col(c)
    return F.when(F.size(c) > 0, F.transform(c, lambda x: hex_to_binary(x, label)))


def text_to_utf8_bytes(c: Column | str) -> Column:
    """Store the text's own UTF-8 bytes (no hex decoding): '1f' becomes 0x3166."""
    return _col(c).cast("binary")
