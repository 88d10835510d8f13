"""Column conversions used by the migration: all JVM-side Spark expressions."""

from ledgerframe.functions.hexcodec import (
    hex_array_is_valid,
    hex_array_to_binary,
    hex_is_valid,
    hex_to_binary,
    padded_hex,
    padded_hex_to_binary,
    text_to_utf8_bytes,
    try_hex_to_binary,
)
from ledgerframe.functions.numbers import (
    int_text_is_valid,
    narrow_to_smallint,
    parse_int,
    smallint_in_range,
    strip_prefix,
    try_parse_int,
    widen_to_bigint,
)
from ledgerframe.functions.times import calendar_day, epoch_millis, utc_day_from_millis

__all__ = [
    "calendar_day",
    "epoch_millis",
    "hex_array_is_valid",
    "hex_array_to_binary",
    "hex_is_valid",
    "hex_to_binary",
    "int_text_is_valid",
    "narrow_to_smallint",
    "padded_hex",
    "padded_hex_to_binary",
    "parse_int",
    "smallint_in_range",
    "strip_prefix",
    "text_to_utf8_bytes",
    "try_hex_to_binary",
    "try_parse_int",
    "utc_day_from_millis",
    "widen_to_bigint",
]
