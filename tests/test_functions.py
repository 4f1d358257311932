"""Tests for timestamp arithmetic and dimension labels."""

from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows, iso, create_df
from tillroll.functions import instants
from tillroll.functions.labels import combination_label, label_values
from tillroll.schema import DIMENSIONS, TIMESTAMP, STRING, build_schema

TIMESTAMP_SCHEMA = build_schema(ts=TIMESTAMP)

timestamp_strategy = st.builds(
    datetime.replace,
    st.datetimes(datetime(1900, 1, 1), datetime(9000, 1, 1), timezones=st.just(UTC)),
    microsecond=st.sampled_from(
        [0, 1, 10, 100, 1_000, 20_000, 250_000, 500_000, 123_450, 999_999]
    ),
    fold=st.just(0),
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(timestamp_strategy, min_size=30, max_size=30))
def test_timestamp_functions_match_python_datetime(spark, timestamps):
    day = instants.utc_day("ts")
    result = create_df(spark, TIMESTAMP_SCHEMA, zip(timestamps)).select(
        instants.format_iso_timestamp("ts"),
        day,
        instants.utc_week("ts"),
        instants.utc_midnight(instants.month_start_date(day)),
        instants.floor_to_period("ts", instants.HALF_HOUR),
    )
    expected = [
        (
            iso(ts),
            ts.date(),
            ts.date() - timedelta(days=ts.weekday()),
            datetime(ts.year, ts.month, 1, tzinfo=UTC),
            ts.replace(minute=ts.minute // 30 * 30, second=0, microsecond=0),
        )
        for ts in timestamps
    ]
    assert_rows(result, expected)


def test_fractional_seconds_are_formatted_in_groups_of_three_digits(spark):
    iso_strings = [
        "2024-03-10T02:30:00Z",
        "2024-03-10T02:30:00.500Z",
        "2024-03-10T02:30:00.250Z",
        "2024-03-10T02:30:00.000100Z",
        "1969-12-31T23:59:59.999990Z",
        "1969-12-31T23:59:59.900Z",
    ]
    timestamps_df = create_df(
        spark, TIMESTAMP_SCHEMA, zip(map(datetime.fromisoformat, iso_strings))
    )
    assert_rows(
        timestamps_df.select(instants.format_iso_timestamp("ts")), zip(iso_strings)
    )


def test_thirty_day_shift_is_720_hours_across_dst_transition(spark):
    start = datetime(2024, 4, 1, tzinfo=UTC)
    shifted_ts = instants.shift_timestamp("ts", -30 * instants.DAY)
    result = create_df(spark, TIMESTAMP_SCHEMA, [(start,), (None,)]).select(
        shifted_ts, instants.utc_day(shifted_ts)
    )
    assert_rows(
        result, [(start - timedelta(hours=720), date(2024, 3, 2)), (None, None)]
    )


def test_to_micros_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        instants.to_micros(datetime(2024, 1, 1))


def test_labels_omit_only_null_dimensions(spark):
    combinations = [
        {"cha": "POS", "cur": "EUR", "cic": "DE", "sty": "NEW"},
        {"sloc": "IN"},
        {"cur": ""},
        {},
    ]
    result = create_df(
        spark, build_schema(**dict.fromkeys(DIMENSIONS, STRING)), combinations
    ).select(combination_label())
    assert_rows(result, zip(["cha:POS,cur:EUR,sty:NEW,cic:DE", "sloc:IN", "cur:", ""]))


def test_label_values_parses_first_matching_token_per_dimension(spark):
    expected = {
        "": (None, None, None, None, None),
        ",sloc:IN": (None, None, "IN", None, None),
        "cha:,cur:iso:GBP": ("", "iso:GBP", None, None, None),
        "cur:💶,sloc:DE,sloc:FR,cic:X": (None, "💶", "DE", None, "X"),
        "CHA:POS, cur:EUR,xsty:NEW,cic": (None, None, None, None, None),
    }
    labels_df = create_df(spark, build_schema(label=STRING), zip(expected))
    assert_rows(
        labels_df.withColumns(label_values(F.col("label"))),
        [(label, *dims) for label, dims in expected.items()],
    )
