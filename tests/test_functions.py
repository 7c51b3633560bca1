"""Tests for column expressions on boundary and invalid values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, DecimalType, ShortType

from starmill.functions import casts, dates
from starmill.functions.documents import parse_json_object
from starmill.functions.keys import NULL_KEY, concat_key, surrogate_key
from starmill.functions.paths import matches_glob, path_attribute
from starmill.functions.text import case_label, full_name, like
from starmill.runtime import create_small_dataframe
from tests.support import collect_rows

EXPECTED_CASTS = {
    "identifier": (
        casts.identifier,
        {"12": 12, "012": None, "0": None, "12\n": None, "１": None, "9" * 19: None},
    ),
    "whole_number": (
        casts.whole_number,
        {"10785.0": 10785, "007": 7, "1.00": None, "1.5": None, "-1": None, "": None},
    ),
    "cents": (
        casts.cents_to_units,
        {
            "1299.0": 12.99,
            "-5": -0.05,
            "1,299": None,
            "+1": None,
            ".5": None,
            "NaN": None,
        },
    ),
    "flag": (
        casts.flag,
        {"T": True, "fAlSe": False, "yes": None, "1": None, " t": None},
    ),
    "epoch": (
        casts.epoch_time,
        {
            "0": datetime(1970, 1, 1),
            "9999999999.0": datetime(2286, 11, 20, 17, 46, 39),
            "n/a": None,
        },
    ),
    "time": (
        casts.time_to_second,
        {
            "2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000),
            "2025-09-30 10:00:60": None,
            "2025-09-30": None,
        },
    ),
    "compact_date": (
        dates.compact_date,
        {
            "20240229": date(2024, 2, 29),
            "20250229": None,
            "2025011": None,
            "00000101": None,
        },
    ),
    "week": (
        lambda day: dates.date_bucket(day, "week"),
        {"2012-01-01": date(2011, 12, 26), "2012-01-02": date(2012, 1, 2)},
    ),
    "quarter": (
        lambda day: dates.date_bucket(day, "quarter"),
        {"2012-06-30": date(2012, 4, 1)},
    ),
    "safe_date": (
        lambda day: dates.safe_date(lit("2025-09"), day),
        {"1": date(2025, 9, 1), "31": None, "1 ": None},
    ),
    "like": (
        lambda text: like(text, "a\\_%"),
        {"a\\bc": True, "a_c": False, "A\\b": False, "a\\\n\n": True},
    ),
    "glob": (
        lambda name: matches_glob(name, "*.csv"),
        {"_a.csv": True, ".csv": True, "a.CSV": False, "a.csv\n": False},
    ),
    "attribute": (
        lambda path: path_attribute(path, "table"),
        {"x/table=a=b/y": "a=b", "mytable=a": None, "table=": ""},
    ),
    "json": (
        lambda text: parse_json_object(text, "a string")["a"],
        {
            ' {"a": "\\u00e9"}\n': "é",
            '{"a": "x"': None,
            '{"a": "x"} 1': None,
            '{"a": "x"},{}': None,
            "{'a': 'x'}": None,
        },
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", EXPECTED_CASTS)
def test_expression(spark, configure, name, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expression, expected = EXPECTED_CASTS[name]
    expected = {**expected, None: None}
    input_df = create_small_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    assert dict(collect_rows(input_df.select("text", expression("text")))) == expected


def test_keys_are_never_null(spark):
    ids_df = create_small_dataframe(
        spark, [(43659, 1), (None, None)], "a bigint, b smallint"
    )
    first, second = collect_rows(
        ids_df.select(surrogate_key("b"), surrogate_key("a", "b"), concat_key("a", "b"))
    )
    assert first == (
        "c4ca4238a0b923820dcc509a6f75849b",
        "a709654ea6a38420aa16bf9e54ecf0bf",
        "43659-1",
    )
    assert second[0] == NULL_KEY == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_full_name_and_case_label_handle_nulls(spark):
    people_df = create_small_dataframe(
        spark,
        [("Ann", None, "Lee", 1), (None, None, None, None)],
        "a string, b string, c string, code int",
    )
    result_df = people_df.select(
        full_name("a", "b", "c"), case_label("code", {1: "one"}, "other")
    )
    assert collect_rows(result_df) == [("Ann  Lee", "one"), ("  ", "other")]


def test_date_bucket_rejects_unknown_grain():
    with pytest.raises(ValueError, match="fortnight"):
        dates.date_bucket("day", "fortnight")


def test_strict_cast_preserves_decimal_precision(spark):
    input_df = create_small_dataframe(spark, [("1.23450",), (None,)], "`a.b` string")
    assert collect_rows(
        input_df.select(casts.strict_cast("a.b", DecimalType(19, 4)))
    ) == [(Decimal("1.2345"),), (None,)]


@pytest.mark.parametrize(
    ("text", "data_type"),
    [
        ("1.23456", DecimalType(19, 4)),
        ("40000", ShortType()),
        ("1.5", ShortType()),
        ("maybe", BooleanType()),
    ],
)
def test_strict_cast_error_reports_column_and_value(spark, text, data_type):
    with pytest.raises(Exception, match=f"value of amount does not fit .*{text}"):
        create_small_dataframe(spark, [(text,)], "amount string").select(
            casts.strict_cast("amount", data_type)
        ).collect()
