"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from tests.support import at, get_executed_plan
from tillroll.operators import (
    combinations,
    documents,
    facets,
    orders,
    rankings,
    requests,
)
from tillroll.operators.shapes import FACET
from tillroll.operators.windows import Backlog
from tillroll.sources.tables import read_table


def test_run_pushes_down_time_filters_and_prunes_columns(
    spark, sample_dir, session_settings
):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})
    backlog = Backlog.since(at(), at(days=70))
    plan = get_executed_plan(
        FACET.summarise(
            backlog.assign(read_table(spark, sample_dir, "transactions")),
            backlog.grid.length,
        )
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(ts.*LessThanOrEqual\(ts", plan
    )
    assert "order_id" not in plan
    assert "Join" not in plan


def test_json_is_parsed_once_when_decoded_rows_are_filtered(spark, sample_dir):
    decoded_df = documents.decode(read_table(spark, sample_dir, "transaction_docs"))
    assert (
        get_executed_plan(decoded_df.filter("status = 'ok' AND ts IS NOT NULL")).count(
            "parseJson"
        )
        == 1
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        rankings.daily_top_outlets(read_table(spark, sample_dir, "transactions"))
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    ("answer", "source"),
    [
        (requests.histograms_for, "transactions"),
        (requests.filter_counts_for, "summary_archive"),
        (requests.documents_for, "summary_archive"),
    ],
)
def test_request_joins_need_no_broadcast_and_salt_hot_keys(
    spark, sample_dir, session_settings, answer, source
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        answer(
            read_table(spark, sample_dir, "summary_requests"),
            read_table(spark, sample_dir, source),
        )
    )
    assert not re.search("Broadcast|Cartesian", plan)
    assert re.search(r"Join \[outlet_id[^]]*_lane#", plan)
