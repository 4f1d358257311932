"""Test the pruned top-k inner product search against brute-force scoring of all pairs."""

import re
from math import floor

import duckdb
import numpy as np
import pytest

from tests.llm.support import to_multiset, create_test_df
from tests.support import get_executed_plan
from tillroll.llm import queries
from tillroll.llm.top_k import (
    SEGMENTS,
    quantise,
    segment_statistics,
    top_inner_products,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, k, every=1):
    vectors = {
        vec_id: [floor(64 * value) for value in embedding] for vec_id, embedding in rows
    }
    for query_id in (vec_id for vec_id in vectors if vec_id % every == 0):
        products = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        scores = {
            vec_id: max(-(2**63), min(product, 2**63 - 1))
            for vec_id, product in products.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )


def test_upper_bounds_hold_and_tighten_with_finer_segments():
    vectors = np.random.default_rng(1).integers(-5, 6, (300, 64)).cumsum(axis=1)
    products = vectors @ vectors.T
    coarse, medium, fine = (
        (stats := segment_statistics(vectors, n_segments)) @ stats.T
        for n_segments in SEGMENTS
    )
    assert (
        (fine >= products).all()
        and (medium >= fine - 1e-6).all()
        and (coarse >= medium - 1e-6).all()
    )
    assert (coarse < np.sort(products, axis=1)[:, [-20]]).mean() > 0.8


@pytest.mark.parametrize("block_rows", [100, 10_000])
def test_matches_brute_force_on_smooth_noisy_and_tied_vectors(spark, block_rows):
    rng = np.random.default_rng(2)
    smooth = rng.normal(0, 0.1, (600, 21)).cumsum(axis=1)
    noisy = rng.normal(0, 0.5, (400, 21))
    rows = list(
        enumerate(
            rng.permutation(np.vstack([smooth, noisy, noisy[[0] * 500]])).tolist()
        )
    )
    vectors_df = quantise(create_test_df(spark, EMBEDDING_SCHEMA, rows), 64)
    top_k_df = top_inner_products(
        vectors_df.filter("vec_id % 12 = 0"), vectors_df, 5, block_rows
    )
    assert not re.search(r"Join|hashpartitioning\(tile", get_executed_plan(top_k_df))
    assert to_multiset(top_k_df) == to_multiset(brute_force_top_k(rows, 5, every=12))


@pytest.mark.parametrize("k", [2, 11])
def test_later_passes_break_ties_by_id_and_fill_partial_results(spark, k):
    rows = [
        (vec_id, [[1.0], [0.0], [1e12], [-1e12]][vec_id % 4]) for vec_id in range(12)
    ]
    vectors_df = quantise(create_test_df(spark, EMBEDDING_SCHEMA, rows), 64)
    top_k_df = top_inner_products(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k, block_rows=1
    )
    assert to_multiset(top_k_df) == to_multiset(brute_force_top_k(rows, k, every=3))


def test_handles_edge_case_rows(spark):
    overflow_rows = [(3, [1e12, 1.0]), (4, [-1e12]), (5, [2e12])]
    valid_rows = [
        (-1, [0.5, -0.01]),
        (0, [0.5]),
        (1, []),
        (2, [0.0, 0.0, 1.0]),
        *overflow_rows,
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [float("nan")]),
        (9, [1.0, float("-inf")]),
        (None, [1.0]),
    ]
    vectors_df = quantise(
        create_test_df(
            spark,
            EMBEDDING_SCHEMA,
            [*valid_rows, *invalid_rows, valid_rows[0], (0, [0.75])],
        ),
        64,
    )
    assert to_multiset(top_inner_products(vectors_df, vectors_df, 20)) == to_multiset(
        brute_force_top_k(valid_rows, 20)
    )
    assert (
        top_inner_products(
            vectors_df, quantise(create_test_df(spark, EMBEDDING_SCHEMA, []), 64), 20
        ).collect()
        == []
    )


def test_sample_results_match_duckdb_reference(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert to_multiset(queries.nearest_vectors(spark, sample_dir)) == to_multiset(
        expected
    )
