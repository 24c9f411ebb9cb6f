"""Scalar rules: trimming, match keys, hashed IDs, flags, dates, durations, rounding."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from chartwise.functions.numeric import round_half_up
from chartwise.functions.text import (clean, hashed_track_id, match_key, parse_dotted_date, parse_flag,
                                      parse_int, parse_iso_date, parse_slash_or_dash_date)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_clean_trims_unicode_space_and_blanks_to_null(spark):
    assert one(spark, clean("v"), "　 Stellar Nine\t ") == "Stellar Nine"
    assert one(spark, clean("v"), " 　 ") is None
    assert one(spark, clean("v"), "a  b") == "a  b"
    assert one(spark, clean("v"), None) is None


def test_match_key_keeps_only_latin_letters_and_digits(spark):
    assert one(spark, match_key("v"), "Magnetic (Remix)") == "magneticremix"
    assert one(spark, match_key("v"), "찖 Love 2") == "love2"
    assert one(spark, match_key("v"), "ステラ") == ""
    assert one(spark, match_key("v"), None) == ""


def test_hashed_track_id_goldens(spark):
    df = spark.createDataFrame([("ATEEZ", "BAD"), ("BIGBANG", "봄여름가을겨울")], "a string, t string")
    ids = df.select(hashed_track_id(match_key("a"), match_key("t")).alias("id")).collect()
    assert [r["id"] for r in ids] == ["trk_69c5375146af", "trk_11accf1e0993"]


def test_flags_dates_and_integers(spark):
    assert one(spark, parse_flag("v"), " TRUE ") is True
    assert one(spark, parse_flag("v"), "yes") is True
    assert one(spark, parse_flag("v"), "0") is False
    assert one(spark, parse_flag("v"), "maybe") is None
    assert one(spark, parse_dotted_date("v"), "2026.8.30") == datetime.date(2026, 8, 30)
    assert one(spark, parse_dotted_date("v"), "2026/08/28") == datetime.date(2026, 8, 28)
    assert one(spark, parse_dotted_date("v"), "") is None
    assert one(spark, parse_slash_or_dash_date("v"), "2026/07/10") == datetime.date(2026, 7, 10)
    assert one(spark, parse_slash_or_dash_date("v"), "2026-07-10") == datetime.date(2026, 7, 10)
    assert one(spark, parse_int("v"), " 17 ") == 17
    assert one(spark, parse_int("v"), "17a") is None


def test_round_half_up(spark):
    assert one(spark, round_half_up("v", 2), 2.675, "v double") == 2.68
    assert one(spark, round_half_up("v", 1), 37.45, "v double") == 37.5
    assert one(spark, round_half_up("v", 1), 12.5, "v double") == 12.5
    assert one(spark, round_half_up("v", 0), -2.5, "v double") == -3.0
    assert one(spark, round_half_up(F.col("v"), 6), None, "v double") is None


def test_iso_dates_need_all_digits(spark):
    values = ["2026-01-02", " 2026-01-02　", "2026-1-2", "2026-01-1T", "2026-02-30", "2026/01/02", "+026-01-02", "2026-01-02T00", "", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(parse_iso_date("v")).collect()
    assert [str(r[0]) for r in rows] == ["2026-01-02", "2026-01-02"] + ["None"] * 8
