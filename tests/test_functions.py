"""Edge-case tests for column expressions. The malformed strings and contact details are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit, try_variant_get

from shopledger.functions import times
from shopledger.functions.contacts import normalize_email, normalize_telephone
from shopledger.functions.json_values import (
    json_type,
    cast_json_value,
    with_parsed_json,
)
from shopledger.functions.spelling import normalize_spelling
from shopledger.model import CITIES


def assert_maps(spark, expression, expected):
    """Assert that ``expression`` maps each input (column ``text``, also parsed as ``json``) to its expected value."""
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("text"))
    assert (
        dict(
            with_parsed_json(input_df, "text", "json")
            .select("text", expression)
            .collect()
        )
        == expected
    )


def test_json_parsing_requires_single_complete_value(spark):
    valid = {
        ' {"a": 1}\n': "object",
        "[]": "array",
        '"1"': "string",
        "1e3": "number",
        "true": "boolean",
    }
    malformed = [
        "",
        " ",
        "[1",
        "[1]]",
        "[1],2",
        "[1] [2]",
        "{}x",
        "{'a': 1}",
        "[1,]",
        "NaN",
        "1],[2",
        None,
    ]
    assert_maps(spark, json_type(col("json")), valid | dict.fromkeys(malformed, "null"))


def test_duplicate_json_keys_keep_last_value(spark):
    assert_maps(spark, try_variant_get("json", "$.a", "int"), {'{"a": 1, "a": 2}': 2})


def test_json_casts_require_compatible_types(spark):
    value = col("json")
    incompatible = dict.fromkeys(["true", "null", "[1]", "{}"])
    integers = {
        "7": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.0": None,
        "7e0": None,
        '"7"': None,
    }
    assert_maps(spark, cast_json_value(value, "bigint"), integers | incompatible)
    assert_maps(
        spark, cast_json_value(value, "int"), {"7": 7, str(2**31): None} | incompatible
    )
    assert_maps(
        spark,
        cast_json_value(value, "double"),
        {"3": 3.0, "3.9": 3.9, "1e999": None, '"3"': None} | incompatible,
    )
    assert_maps(
        spark,
        cast_json_value(value, "string"),
        {'"\\u00e4 "': "ä ", '""': "", "7": None} | incompatible,
    )
    rounded = {
        "695": "695",
        "2.675": "2.68",
        "-1.005": "-1.01",
        "1.5e1": "15",
        "9" * 16 + ".994": "9" * 16 + ".99",
    }
    prices = {text: Decimal(price) for text, price in rounded.items()} | dict.fromkeys(
        ["9" * 16 + ".995", '"1.5"']
    )
    assert_maps(spark, cast_json_value(value, "decimal(18,2)"), prices | incompatible)


def test_timestamps_use_utc_regardless_of_time_zone(hot_spark):
    timestamps = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-02T20:00:24.999+02:00": datetime(2025, 3, 2, 18, 0, 24),
        "2024-02-29T23:45:00-00:30": datetime(2024, 3, 1, 0, 15),
    }
    out_of_range = [
        "2025-02-29T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T00:00:60Z",
        "2025-01-01T00:00:00+24:00",
    ]
    malformed = [
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00Z",
        "2025-01-01T00:00:00Z\n",
        "",
        None,
    ]
    assert_maps(
        hot_spark,
        times.parse_stamp(col("text")),
        timestamps | dict.fromkeys(out_of_range + malformed),
    )
    formatted = {"2025-03-09 02:30:00.999": "2025-03-09T02:30:00+00:00", None: None}
    assert_maps(
        hot_spark, times.stamp_text(col("text").cast("timestamp_ntz")), formatted
    )


def test_timestamp_literal_converts_to_utc_and_rejects_invalid_input(hot_spark):
    assert_maps(
        hot_spark,
        times.timestamp_literal("2025-03-09T04:30+02:00"),
        {"": datetime(2025, 3, 9, 2, 30)},
    )
    with pytest.raises(ValueError):
        times.timestamp_literal("yesterday")


def test_date_parsing_is_strict(spark):
    invalid = dict.fromkeys(
        ["2025-02-29", "2025-1-1", "2025-01", " 2025-01-01", "2025-01-01T00:00:00Z", ""]
    )
    assert_maps(
        spark,
        times.parse_date(col("text")),
        {"2024-02-29": date(2024, 2, 29)} | invalid,
    )


def test_normalizes_email_and_telephone(spark):
    assert_maps(
        spark,
        normalize_email(col("text")),
        {" ÄB@Shop.example ": "Äb@shop.example", "n/a": None, None: None},
    )
    assert_maps(
        spark,
        normalize_telephone(col("text")),
        {"+999 (0) 12": "999012", "000-000": None, "n/a": None},
    )


def test_normalizes_spelling(spark):
    spellings = {
        " TARTU ": "Tartu",
        "pa\u0308rnu": "Pärnu",
        "VÕRU": "Võru",
        "Parnu": "Parnu",
        "": "",
        None: None,
    }
    assert_maps(spark, normalize_spelling(col("text"), CITIES), spellings)
