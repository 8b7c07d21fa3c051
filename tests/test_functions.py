"""Tests for column expressions, using hand-picked values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from marketlens.functions import dates, numbers, text, typed_text
from tests.odd_tables import to_epoch
from tests.support import make_df, settings, collect_tuples


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(collect_tuples(df.select("value", column_fn(col("value"))))) == cases


def test_parse_date(spark):
    valid = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = ["2023-02-29", "0000-01-01", "2024-1-01", "2024", None]
    invalid += ["2024-01-01\n", "2024-01-01 x"]
    assert_maps(spark, typed_text.parse_date, valid | dict.fromkeys(invalid))


def test_timestamps_parse_as_utc_during_dst_transition(spark):
    valid = {
        hour: to_epoch(hour) for hour in ("2024-03-10 02:30:59", "1969-12-31 23:00:00")
    }
    invalid = [
        "2024-03-10 24:00:00",
        "2024-03-10T02:00:00",
        "2024-03-10 02:00:60",
        "2024-03-10",
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_maps(
            spark,
            lambda hour: dates.to_utc_epoch(typed_text.parse_timestamp(hour)),
            valid | dict.fromkeys(invalid),
        )


def test_parse_quantity_and_id(spark):
    quantities = {
        "+1": 1,
        " -999999999": -999_999_999,
        "1000000000": None,
        "1.0": None,
        "٣": None,
    }
    assert_maps(spark, typed_text.parse_quantity, quantities)
    assert_maps(
        spark,
        typed_text.parse_id,
        {"09000": 9000, "+1": None, "1" * 19: None, "": None},
    )


def test_parse_price(spark):
    valid = {
        "12.345": "12.35",
        "-12.345": "-12.35",
        "+7": "7",
        "99999999.994": "99999999.99",
    }
    valid |= {"0" * 60 + "1.5": "1.5", "1.004" + "9" * 60: "1"}
    invalid = ["99999999.995", "9" * 60, "1e2", "12.", ".5", "NaN", "12,50"]
    cases = {price: Decimal(value) for price, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, typed_text.parse_price, cases)


def test_parse_flag(spark):
    assert_maps(
        spark,
        typed_text.parse_flag,
        {" ON ": True, "f": False, "tru": None, "1\t": None},
    )


def test_utc_day_and_week_start(spark):
    days = {-1: date(1969, 12, 31), 86_399: date(1970, 1, 1), 86_400: date(1970, 1, 2)}
    assert_maps(spark, dates.utc_day, days, "bigint")
    weeks = {date(2023, 8, 20): date(2023, 8, 14), date(2023, 8, 21): date(2023, 8, 21)}
    assert_maps(spark, dates.week_start, weeks, "date")


def test_date_string_filter_keeps_all_values_in_period(spark):
    period = dates.Period.of_days(date(2023, 8, 21), date(2023, 8, 27))
    in_period = ["2023-08-21", " 2023-08-22", "2023-08-27 ", "2023-08-27 23:00:00"]
    cases = dict.fromkeys(in_period, True) | dict.fromkeys(
        ["2023-08-20 23:00:00", "2023-08-28"], False
    )
    assert_maps(spark, period.may_hold_text, cases)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        dates.Period(datetime(2024, 1, 2), datetime(2024, 1, 1))


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [(1, 32), (57, 800), (-1, 32), (0, 5), (1, 0), (2**63 - 1, 2)]
    ratio = numbers.rounded_ratio(col("a"), col("b")).cast("string")
    actual = [
        row[0]
        for row in make_df(spark, "a bigint, b bigint", pairs).select(ratio).collect()
    ]
    assert actual == [
        "0.0313",
        "0.0713",
        "-0.0313",
        "0.0000",
        None,
        "4611686018427387903.5000",
    ]


def test_tokenization(spark):
    cases = {
        "Chef  D’HÔTEL\n(h/f)": "chef d’hôtel h f",
        "'a''b' c_d 2x8": "a b c d 2x8",
        "Hôtel": "hôtel",
        "ΟΔΟΣ.Α": "οδος α",
        "a'" * 50_000: "a'" * 49_999 + "a",
        "★": "",
        None: None,
    }
    assert_maps(spark, text.token_text, cases)


def test_stemming(spark):
    cases = {
        "d'hôtels l’d'école boss": "hotel d'ecole bos",
        "s o'clock ß": " o'clock ß",
        "한 ś": "한 ",
        None: None,
    }
    assert_maps(spark, text.stem_text, cases)
