"""Tests for parsing text values. The malformed inputs are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockwright.functions import forms
from stockwright.functions.dates import day_interval
from stockwright.session import create_small_dataframe
from tests.support import settings, collect_tuples

VALID_INPUTS = {
    forms.integer: {"12": 12, " -7  ": -7, "007": 7, "999999999": 999_999_999},
    forms.identifier: {"0": 0, " 555 ": 555, "9" * 18: 10**18 - 1},
    forms.dec2: {"3": Decimal(3), "-0,5": Decimal("-0.5"), " 15.25 ": Decimal("15.25")},
    forms.dec3: {"15.000": Decimal(15), "0,125": Decimal("0.125")},
    forms.dec7: {"39,9508733": Decimal("39.9508733"), "-75.1": Decimal("-75.1")},
    forms.iso_date: {"2016-02-29": date(2016, 2, 29), " 1900-01-01 ": date(1900, 1, 1)},
    forms.dmy_date: {
        "05/06/2016": date(2016, 6, 5),
        " 31/12/2099 ": date(2099, 12, 31),
    },
    forms.timestamp: {
        "2016-03-13 02:30:00": datetime(2016, 3, 13, 2, 30),
        " 2016-05-31 23:59:59.9999999 ": datetime(2016, 5, 31, 23, 59, 59, 999_999),
    },
    forms.timestamp_date: {"2016-05-31 23:59:59.9999999": date(2016, 5, 31)},
}
INVALID_INPUTS = {
    forms.integer: ["+5", "1234567890", "5\t", "5\n", "٣", "1.0", "12 pcs", "-"],
    forms.identifier: ["-1", "9" * 19, "1e3"],
    forms.dec2: ["1.", ".5", "1.234", "3,1E+10", "1,000.5"],
    forms.dec3: ["0.1234"],
    forms.dec7: ["0.12345678"],
    forms.iso_date: ["2016-6-1", "05/06/2016", "2016-06-05 00:00:00", "2015-02-29"],
    forms.dmy_date: ["5/6/2016", "2016-06-05", "31/06/2016"],
    forms.timestamp: ["2016-05-01", "2016-05-01 24:00:00", "2016-05-01T10:00:00"],
    forms.timestamp_date: ["2016-05-01 10:00:00.12345678", "2016-02-30 10:00:00"],
}
ALWAYS_INVALID_INPUTS = [None, "NULL", "", " ", "n/a"]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("form", VALID_INPUTS, ids=lambda form: form.name)
def test_parses_valid_inputs_and_returns_null_for_invalid_inputs(spark, form, ansi):
    expected = {
        **VALID_INPUTS[form],
        **dict.fromkeys([*INVALID_INPUTS[form], *ALWAYS_INVALID_INPUTS]),
    }
    raw_df = create_small_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    time_zone = "America/New_York"
    with settings(
        spark, {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": time_zone}
    ):
        parsed_rows = collect_tuples(
            raw_df.select("text", form("text"), form.fits("text"))
        )
    assert {text: value for text, value, _ in parsed_rows} == expected
    assert {text for text, _, is_valid in parsed_rows if is_valid} == set(
        VALID_INPUTS[form]
    )


@pytest.mark.parametrize(
    "form, layout",
    [(forms.iso_date, "%1$d-%2$02d-%3$02d"), (forms.dmy_date, "%3$02d/%2$02d/%1$d")],
)
def test_date_parsers_accept_exactly_the_valid_dates_in_supported_range(
    spark, form, layout
):
    raw_df = (
        spark.range(1899, 2101)
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(13))))
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(32))))
        .select(F.format_string(layout, "id", "month", "day").alias("text"))
    )
    parsed_dates = sorted(
        day
        for (day,) in collect_tuples(
            raw_df.where(form.fits("text")).select(form("text"))
        )
    )
    start = date(1900, 1, 1)
    end_exclusive = date(2100, 1, 1)
    assert parsed_dates == [
        start + timedelta(n) for n in range((end_exclusive - start).days)
    ]


def test_is_open_matches_only_the_exact_null_string(spark):
    raw_df = create_small_dataframe(
        spark, [("NULL",), ("null",), ("NULL ",), (None,)], "done string"
    )
    assert collect_tuples(raw_df.where(forms.is_open("done"))) == [("NULL",)]


def test_day_interval_ignores_argument_order_and_dst(spark):
    start = F.lit(date(2016, 11, 1))
    end = F.lit(date(2016, 11, 10))
    intervals = [day_interval(*pair) for pair in ((start, end), (end, start))]
    null_interval = day_interval(end, F.lit(None).cast("date"))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert collect_tuples(spark.range(1).select(*intervals, null_interval)) == [
            (9, 9, None)
        ]
