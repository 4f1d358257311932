"""Tests that `sieve` splits rows into candidates and non-matches with no false negatives, even when saturated."""

import pytest

from tests.support import assert_rows, rows, create_df
from tillroll.functions.sieve import sieve
from tillroll.schema import INT, LONG, STRING, build_schema


@pytest.mark.parametrize(("blocks", "most_candidates"), [(1, 2004), (100, 260)])
def test_filter_has_no_false_negatives(spark, monkeypatch, blocks, most_candidates):
    monkeypatch.setattr("tillroll.functions.sieve._MAX_BLOCKS", blocks)
    records = [
        (None, None),
        (None, None),
        (None, 1),
        ("", None),
        *((str(i), i) for i in range(2000)),
    ]
    lookup_keys = records[:204]
    candidates_df, unmatched_df = sieve(
        create_df(spark, build_schema(name=STRING, number=LONG), records),
        create_df(spark, build_schema(name=STRING, number=INT), lookup_keys),
        ["name", "number"],
    )
    assert_rows(candidates_df.union(unmatched_df), records)
    assert not set(lookup_keys) & set(rows(unmatched_df))
    assert candidates_df.count() <= most_candidates


def test_empty_key_set_yields_no_candidates(spark):
    candidates_df, unmatched_df = sieve(spark.range(5), spark.range(0), ["id"])
    assert (candidates_df.count(), unmatched_df.count()) == (0, 5)
