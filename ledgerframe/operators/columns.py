"""Table-level conversions: rewrite the named columns of a table in one projection.

Each function replaces the listed columns in place (same names, same position)
with the matching expression from ``ledgerframe.functions``; other columns pass
through untouched.  Errors name ``<table>.<column>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from ledgerframe.functions import (
    epoch_millis,
    hex_array_to_binary,
    hex_to_binary,
    narrow_to_smallint,
    padded_hex_to_binary,
    parse_int,
    strip_prefix,
    text_to_utf8_bytes,
    widen_to_bigint,
)


def _replace(df: DataFrame, cols: list[str], make: Callable[[str], Column]) -> DataFrame:
    return df.withColumns({c: make(c) for c in cols})


def convert_hex_columns(df: DataFrame, cols: list[str], table: str = "table") -> DataFrame:
    return _replace(df, cols, lambda c: hex_to_binary(c, f"{table}.{c}"))


def convert_padded_hex_columns(df: DataFrame, cols: list[str], table: str = "table") -> DataFrame:
    return _replace(df, cols, lambda c: padded_hex_to_binary(c, f"{table}.{c}"))


def convert_hex_array_columns(df: DataFrame, cols: list[str], table: str = "table") -> DataFrame:
    return _replace(df, cols, lambda c: hex_array_to_binary(c, f"{table}.{c}"))


def convert_text_bytes_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return _replace(df, cols, text_to_utf8_bytes)


def convert_epoch_millis_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return _replace(df, cols, epoch_millis)


def narrow_int_columns(df: DataFrame, cols: list[str], table: str = "table") -> DataFrame:
    return _replace(df, cols, lambda c: narrow_to_smallint(c, f"{table}.{c}"))


def widen_int_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return _replace(df, cols, widen_to_bigint)
