"""Column conversions on hand-written values, including the ones that must fail."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerframe.functions import (
    epoch_millis,
    hex_array_to_binary,
    hex_is_valid,
    hex_to_binary,
    narrow_to_smallint,
    padded_hex_to_binary,
    parse_int,
    strip_prefix,
    text_to_utf8_bytes,
    widen_to_bigint,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"c {ddl}")


def run(df, expr):
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_hex_decodes_case_and_white_space(spark):
    df = one_col(spark, ["ab", "AB", "ab cd", " ab\t\r\ncd ", "", None], "string")
    assert run(df, hex_to_binary("c", "t")) == [b"\xab", b"\xab", b"\xab\xcd", b"\xab\xcd", b"", None]


@pytest.mark.parametrize("bad", ["abc", "zz", "0xab", "a b", "ab cd", "é1"])
def test_hex_rejects_bad_text(spark, bad):
    df = one_col(spark, [bad], "string")
    with pytest.raises(Exception, match="invalid hex"):
        df.select(hex_to_binary("c", "t")).collect()


def test_hex_validity_matches_decoder(spark):
    vals = ["ab", "AB", "ab cd", "abc", "zz", "a b", None, ""]
    df = one_col(spark, vals, "string")
    assert run(df, hex_is_valid("c")) == [True, True, True, False, False, False, True, True]


def test_padded_hex(spark):
    df = one_col(spark, ["abc", "0abc", None], "string")
    assert run(df, padded_hex_to_binary("c", "t")) == [b"\x0a\xbc", b"\x0a\xbc", None]


def test_hex_arrays(spark):
    df = one_col(spark, [None, [], ["02", "01", "02"], ["ab", None]], "array<string>")
    assert run(df, hex_array_to_binary("c", "t")) == [None, None, [b"\x02", b"\x01", b"\x02"], [b"\xab", None]]


def test_hex_array_elements_are_not_padded(spark):
    df = one_col(spark, [["abc"]], "array<string>")
    with pytest.raises(Exception, match="invalid hex"):
        df.select(hex_array_to_binary("c", "t")).collect()


def test_text_bytes_are_not_decoded(spark):
    df = one_col(spark, ["1f"], "string")
    assert run(df, text_to_utf8_bytes("c")) == [b"\x31\x66"]


def test_epoch_millis_floors_and_ignores_session_zone(spark):
    values = [dt.datetime(2024, 1, 1, 0, 0, 0, 1900), dt.datetime(1969, 12, 31, 23, 59, 59, 999500), dt.datetime(2024, 3, 10, 2, 30)]
    df = one_col(spark, values, "timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert run(df, epoch_millis("c")) == [1704067200001, -1, 1710037800000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_strip_prefix(spark):
    df = one_col(spark, ["chain:qq", "chaintest:qq", "abc", None], "string")
    assert run(df, strip_prefix("c", 6)) == ["qq", "est:qq", "", None]


def test_narrow_int(spark):
    df = one_col(spark, [32767, -32768, None], "int")
    assert run(df, narrow_to_smallint("c", "t")) == [32767, -32768, None]
    with pytest.raises(Exception, match="out of 16-bit range"):
        one_col(spark, [32768], "int").select(narrow_to_smallint("c", "t")).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_independent_of_ansi(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        df = one_col(spark, [" 12 ", "+7", "-3", None], "string")
        assert run(df, parse_int("c", "t")) == [12, 7, -3, None]
        for bad in ["", "1.5", "2147483648", "12a", " "]:
            with pytest.raises(Exception, match="unparseable integer"):
                one_col(spark, [bad], "string").select(parse_int("c", "t")).collect()
        with pytest.raises(Exception, match="out of 16-bit range"):
            one_col(spark, [40000], "int").select(narrow_to_smallint("c", "t")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_widen(spark):
    assert run(one_col(spark, [-1], "int"), widen_to_bigint("c")) == [-1]


def test_guards_hold_when_only_counting_other_columns(spark):
    """A failing guard in a written column fails the write even though count() would prune it."""
    df = spark.createDataFrame([("zz", 1)], "c string, n int").select(hex_to_binary("c", "t").alias("b"), "n")
    assert df.count() == 1
    with pytest.raises(Exception, match="invalid hex"):
        df.write.format("noop").mode("overwrite").save()
