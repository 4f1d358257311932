"""Tests for the facet and combination summaries, using hand-written cases."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at, iso, payment, rows, transactions
from tillroll.operators.facets import (
    CHANNEL_KEYS,
    facet_histogram,
    merge_histograms,
    build_channel_histograms,
    window_totals,
)
from tillroll.operators.shapes import COMBINATION, FACET
from tillroll.operators.windows import HALF_HOURS
from tillroll.schema import FACETS
from tillroll.sources.tables import read_table

parametrize_shapes = pytest.mark.parametrize(
    "shape", [FACET, COMBINATION], ids=lambda shape: shape.name
)

NULL_FACETS = {"sloc": None, "cic": None, "sty": None}
UAE_DIMENSIONS = {"cur": "AED", "sloc": "AE", "cic": "AE", "sty": "NEW"}


def items(**counts):
    return list(counts.items())


def make_summary(minute, outlet, *entries):
    return outlet, iso(at(minute)), iso(at(minute + 30)), entries


FACET_CASES = {
    "each window gets its own summary": (
        [payment(at(29)), payment(at(31), sloc="US")],
        [
            make_summary(
                0, "shop", ("INR", "ECOM", items(IN=1), items(IN=1), items(RETURNING=1))
            ),
            make_summary(
                30,
                "shop",
                ("INR", "ECOM", items(US=1), items(IN=1), items(RETURNING=1)),
            ),
        ],
    ),
    "a window without facet values gives no summary": (
        [payment(at(29), sloc=None, sty=None), payment(at(31), **NULL_FACETS)],
        [make_summary(0, "shop", ("INR", "ECOM", None, items(IN=1), None))],
    ),
    "channels share a summary": (
        [
            payment(at(29), cha="POS", **UAE_DIMENSIONS),
            payment(at(29), **UAE_DIMENSIONS),
        ],
        [
            make_summary(
                0,
                "shop",
                *(
                    ("AED", cha, items(AE=1), items(AE=1), items(NEW=1))
                    for cha in ("ECOM", "POS")
                ),
            )
        ],
    ),
    "currencies do not": (
        [payment(at(29), cur="AED"), payment(at(29), cur="USD")],
        [
            make_summary(
                0, "shop", (cur, "ECOM", items(IN=1), items(IN=1), items(RETURNING=1))
            )
            for cur in ("AED", "USD")
        ],
    ),
    "values are counted per outlet": (
        [
            payment(at(29), sloc=None, cic="AE"),
            payment(at(29), sloc=None, cic="AE", sty="NEW"),
            payment(at(29), sloc=None, outlet_id="kiosk"),
        ],
        [
            make_summary(
                0, "shop", ("INR", "ECOM", None, items(AE=2), items(NEW=1, RETURNING=1))
            ),
            make_summary(
                0, "kiosk", ("INR", "ECOM", None, items(IN=1), items(RETURNING=1))
            ),
        ],
    ),
    "an outlet with a single facet is kept": (
        [
            payment(at(29)),
            payment(at(29), outlet_id="kiosk", sloc=None, cic=None, sty="NEW"),
        ],
        [
            make_summary(
                0, "shop", ("INR", "ECOM", items(IN=1), items(IN=1), items(RETURNING=1))
            ),
            make_summary(0, "kiosk", ("INR", "ECOM", None, None, items(NEW=1))),
        ],
    ),
    "a partial row counts in the facets that it has": (
        [payment(at(31), sloc="US"), payment(at(31), sloc=None, cic=None)],
        [
            make_summary(
                30,
                "shop",
                ("INR", "ECOM", items(US=1), items(IN=1), items(RETURNING=2)),
            )
        ],
    ),
    "null keys are groups of their own and sort first": (
        [payment(at(1), outlet_id=None, cur=None, cha=cha) for cha in ("", None)]
        + [payment(None)],
        [
            make_summary(
                0,
                None,
                *(
                    (None, cha, items(IN=1), items(IN=1), items(RETURNING=1))
                    for cha in (None, "")
                ),
            )
        ],
    ),
}


@pytest.mark.parametrize(
    ("payments", "expected"), FACET_CASES.values(), ids=FACET_CASES
)
def test_facet_summaries(spark, payments, expected):
    assert_rows(FACET.rollup(transactions(spark, payments)), expected)


def test_partial_label_is_not_a_subtotal(spark):
    payments = [
        payment(at(29)),
        payment(at(29)),
        payment(at(29), cic=None),
        payment(at(29), sloc="US"),
    ]
    payments += [
        payment(at(31), sloc="US"),
        payment(at(31), sloc="US", outlet_id="kiosk"),
    ]
    domestic_label = "cha:ECOM,cur:INR,sloc:IN,sty:RETURNING"
    foreign_entry = ("cha:ECOM,cur:INR,sloc:US,sty:RETURNING,cic:IN", 1)
    expected = [
        make_summary(
            0,
            "shop",
            (domestic_label, 1),
            (f"{domestic_label},cic:IN", 2),
            foreign_entry,
        ),
        make_summary(30, "shop", foreign_entry),
        make_summary(30, "kiosk", foreign_entry),
    ]
    assert_rows(COMBINATION.rollup(transactions(spark, payments)), expected)


def test_combinations_with_colliding_labels_are_not_merged(spark):
    combinations = [
        {"cur": "EUR", "sloc": "DE"},
        {"cur": "EUR,sloc:DE"},
        {"cur": "EUR,sloc:DE"},
        {},
    ]
    result_df = COMBINATION.rollup(
        transactions(spark, [{"ts": at(1)} | row for row in combinations])
    )
    assert_rows(
        result_df,
        [
            make_summary(
                0, None, ("", 1), ("cur:EUR,sloc:DE", 1), ("cur:EUR,sloc:DE", 2)
            )
        ],
    )


@parametrize_shapes
def test_missing_column_is_treated_as_null(spark, shape):
    sparse_df = transactions(
        spark,
        [payment(at(29), cic=None, sty=None), payment(at(31), cic=None, sty=None)],
    )
    expected = rows(shape.rollup(sparse_df))
    assert len(expected) == 2
    assert_rows(shape.rollup(sparse_df.drop("cic", "sty", "order_id")), expected)


@parametrize_shapes
def test_empty_input_returns_empty_result_with_summary_schema(spark, shape):
    result_df = shape.rollup(transactions(spark, []))
    assert result_df.isEmpty()
    assert result_df.schema.simpleString() == shape.schema.simpleString()


def test_every_timestamped_row_is_counted_once(spark, sample_dir):
    timestamped_df = (
        read_table(spark, sample_dir, "transactions")
        .filter("ts IS NOT NULL")
        .repartition(5)
    )
    totals_df = (
        window_totals(FACET.rollup(timestamped_df))
        .groupBy()
        .sum("location_total", "card_total", "type_total")
    )
    assert rows(totals_df) == rows(timestamped_df.agg(*map(F.count, FACETS)))
    assert rows(
        COMBINATION.rollup(timestamped_df)
        .select(F.inline("filters"))
        .agg(F.sum("count"))
    ) == [(timestamped_df.count(),)]


def test_merges_per_facet_histograms(spark):
    payments = [
        payment(at(1), cha=None),
        payment(at(1)),
        payment(at(1), cha="POS", sloc=None, cic=None),
    ]
    windowed_df = HALF_HOURS.assign(transactions(spark, payments))
    keys = ["window_start", *CHANNEL_KEYS]
    histograms = [facet_histogram(windowed_df, keys, facet) for facet in FACETS]
    country_counts = items(IN=1)
    type_counts = items(RETURNING=1)
    matched_rows = [
        ("ECOM", country_counts, country_counts, type_counts),
        ("POS", None, None, type_counts),
    ]

    merged_df = merge_histograms(histograms, keys)
    assert_rows(
        merged_df.select("cha", *FACETS.values()),
        [*matched_rows, (None, country_counts, country_counts, type_counts)],
    )

    split_df = merge_histograms(histograms, keys, null_safe=False)
    unmatched_rows = [
        (None, country_counts, None, None),
        (None, None, country_counts, None),
        (None, None, None, type_counts),
    ]
    assert_rows(split_df.select("cha", *FACETS.values()), matched_rows + unmatched_rows)
    assert_rows(build_channel_histograms(windowed_df), rows(split_df))
