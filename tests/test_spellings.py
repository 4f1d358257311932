"""Tests for spelling standardisation: scan counts and edge-case rows."""

import pytest

from tests.support import (
    assert_rows,
    at,
    measured,
    payment,
    get_executed_plan,
    rows,
    create_df,
    transactions,
)
from tillroll.operators.spellings import CHANGE_LOG_SCHEMA, standardise
from tillroll.plans.ingest import write_standardised_transactions
from tillroll.plans.stores import transaction_store
from tillroll.schema import DIMENSION_CODE
from tillroll.sources.scratch import materialise
from tillroll.sources.store import DayStore

# All payments and misspellings in this module are synthetic test data.
DIMENSION_VALUES = [
    ("cur", "INR"),
    ("cha", "ECOM"),
    ("sloc", "IN"),
    ("cic", "IN"),
    ("sty", "RETURNING"),
]


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def stores(spark, tmp_path, session_settings, request):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": request.param})
    return transaction_store(spark, str(tmp_path / "store")), DayStore(
        spark, str(tmp_path / "log"), CHANGE_LOG_SCHEMA
    )


def test_scans_input_twice_and_standardised_rows_once_each_for_store_and_result(
    spark, stores
):
    payments = [
        payment(at(), outlet_id="shop" if i % 100 else "SHOP") for i in range(2000)
    ]
    source_df = materialise(transactions(spark, payments))
    with measured(spark) as metrics:
        result = rows(
            write_standardised_transactions(
                source_df, create_df(spark, DIMENSION_CODE, DIMENSION_VALUES), *stores
            )
        )
    assert (
        sum(change_count for *_, change_count, _ in result)
        == stores[1].read().count()
        == 20
    )
    assert len(payments) < metrics["read"] < 4.1 * len(payments)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_all_dimensions_share_one_code_table_scan(spark):
    result = standardise(
        transactions(spark, [payment(at())]),
        materialise(create_df(spark, DIMENSION_CODE, DIMENSION_VALUES)),
    )
    result.collect()
    assert (
        get_executed_plan(result)
        .partition("Initial Plan")[0]
        .count("FileScan parquet [dim")
        == 1
    )


def test_null_empty_and_duplicate_values_are_standardised_per_row(spark, stores):
    codes_df = create_df(
        spark,
        DIMENSION_CODE,
        [
            *DIMENSION_VALUES,
            *DIMENSION_VALUES,
            ("cur", None),
            (None, "usd"),
            ("cur:a", "B"),
        ],
    )
    duplicate = payment(at(), order_id="a", outlet_id="Shop ", cur="inr")
    blank = payment(None, outlet_id=" \t", cha="")
    minority_spelling = payment(at(), order_id=None, outlet_id="SHOP")
    unknown_code = payment(at(), outlet_id=None, cur="a:b")
    wrong_dimension = payment(at(), outlet_id="", cur="in", sty="USD")
    all_null = dict.fromkeys(duplicate)
    expected = [
        *[(duplicate | {"outlet_id": "Shop", "cur": "INR"}, 2, 0)] * 2,
        (blank | {"outlet_id": ""}, 1, 1),
        (minority_spelling | {"outlet_id": "Shop"}, 1, 0),
        (unknown_code, 0, 1),
        (wrong_dimension, 0, 2),
        (all_null, 0, 0),
    ]
    source_df = transactions(
        spark,
        [
            duplicate,
            duplicate,
            blank,
            minority_spelling,
            unknown_code,
            wrong_dimension,
            all_null,
        ],
    )
    store, change_log = stores
    assert_rows(
        write_standardised_transactions(source_df, codes_df, store, change_log),
        [(*row.values(), *counts) for row, *counts in expected],
    )
    assert_rows(store.read(), [row for row, *_ in expected])
    changes = [("a", "outlet_id", "Shop ", "Shop"), ("a", "cur", "inr", "INR")] * 2
    changes += [
        (blank["order_id"], "outlet_id", " \t", ""),
        (None, "outlet_id", "SHOP", "Shop"),
    ]
    assert_rows(change_log.read(), changes)


@pytest.mark.parametrize("given", [[], [payment(at())]], ids=["no rows", "no changes"])
def test_change_log_is_empty_when_no_values_change(spark, stores, given):
    store, change_log = stores
    result = write_standardised_transactions(
        transactions(spark, given),
        create_df(spark, DIMENSION_CODE, []),
        store,
        change_log,
    )
    assert_rows(result, [(*row.values(), 0, 5) for row in given])
    assert_rows(store.read(), given)
    assert_rows(change_log.read(), [])
