"""Exact maximum inner product search, pruned using segment statistics (Hwang, Han and Ahn, CVPR 2012).

Over a segment of n components, the squared distance between two vectors is at least n((m1 - m2)^2 + (s1 - s2)^2),
where m is the mean and s the standard deviation. Since 2xy = |x|^2 + |y|^2 - |x - y|^2, this lower bound on the
distance gives the upper bound n(m1 m2 + s1 s2) on the inner product. Finer segments give tighter bounds.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialise

# Number of segments at each pruning level, from coarse to fine.
SEGMENTS = (4, 16, 32)
BLOCK_ROWS = 8192
# Number of candidate blocks in the first wave. Each later wave multiplies the total searched by this factor.
WAVE_GROWTH = 8

# Number of queries and candidates that a task compares per batch.
_STRIP_QUERIES, _STRIP_CANDIDATES = 64, 512
# Upper bounds are padded by this fraction of |x||y|, which far exceeds any floating-point error.
_BOUND_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)
_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise each `embedding` to an integer `vector` using floor(scale * x), returning one row per `vec_id`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. For duplicate ids, the
    smallest vector is kept. Other columns are ignored.
    """
    non_null = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    ).dropna()
    finite = non_null.filter(
        F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    )
    vector = F.transform("embedding", lambda value: F.floor(value * scale))
    return finite.groupBy("vec_id").agg(F.min(vector).alias("vector"))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantise`. A query never matches its own id, and ties go to the
    smaller id. Shorter vectors are zero-padded, and scores are clamped to the int64 range. If either input is empty,
    the result is empty.

    Both inputs are hash-partitioned by id into blocks of about `block_rows`, and each task processes one pair of
    blocks. This avoids a broadcast and spreads duplicate vectors evenly. Candidates are searched in waves of
    increasing size, each using the current k-th results as pruning thresholds. Pruning improves as the data grows,
    and tasks only emit results that improve on earlier waves.
    """
    if k < 1:
        raise ValueError("k has to be positive")
    queries, candidates = (
        materialise(df.select("vec_id", "vector")) for df in (queries, candidates)
    )
    num_query_blocks, num_candidate_blocks = (
        max(1, ceil(df.count() / block_rows)) for df in (queries, candidates)
    )
    candidates = candidates.withColumn("column", _block_index(num_candidate_blocks))

    wave = range(min(WAVE_GROWTH, num_candidate_blocks))
    initial_queries = queries.withColumns(
        dict.fromkeys(("kth_score", "kth_id"), F.lit(None).cast("bigint"))
    )
    top_k = _rank_top_k(
        _search_wave(initial_queries, num_query_blocks, candidates, wave, k), k
    )
    while wave := range(wave.stop, min(wave.stop * WAVE_GROWTH, num_candidate_blocks)):
        top_k = materialise(top_k)
        kth_results = top_k.filter(F.col("rank") == k).select(
            "query_id", "score", "vec_id"
        )
        with_thresholds = materialise(
            queries.join(
                kth_results.toDF("vec_id", "kth_score", "kth_id"), "vec_id", "left"
            )
        )
        top_k = _rank_top_k(
            top_k.drop("rank").unionByName(
                _search_wave(with_thresholds, num_query_blocks, candidates, wave, k)
            ),
            k,
        )
    return top_k


def segment_statistics(vectors: np.ndarray, num_segments: int) -> np.ndarray:
    """Compute the scaled mean and standard deviation of each vector segment.

    The inner product of two output rows is an upper bound on the inner product of the original vectors.
    """
    values = vectors.astype(float)
    segments = np.array_split(values, min(num_segments, values.shape[1]), axis=1)
    columns = [
        np.sqrt(segment.shape[1]) * stat(segment, axis=1)
        for segment in segments
        for stat in (np.mean, np.std)
    ]
    return np.column_stack(
        [*columns, np.sqrt(_BOUND_TOLERANCE) * np.linalg.norm(values, axis=1)]
    )


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_wave(
    queries: DataFrame,
    num_query_blocks: int,
    candidates: DataFrame,
    wave: range,
    k: int,
) -> DataFrame:
    """Search every query block against every candidate block in the wave, using one task per pair (tile)."""

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def group_by_tile(
        df: DataFrame, query_block: Column, candidate_block: Column
    ) -> GroupedData:
        with_blocks = df.select(
            "*", query_block.alias("row"), candidate_block.alias("place")
        )
        with_tile = with_blocks.select(
            *df.columns, (F.col("row") * len(wave) + F.col("place")).alias("tile")
        )
        return with_tile.repartitionById(num_query_blocks * len(wave), "tile").groupBy(
            "tile"
        )

    wave_candidates = candidates.filter(F.col("column").between(wave[0], wave[-1]))
    query_tiles = group_by_tile(
        queries, _block_index(num_query_blocks), explode_range(len(wave))
    )
    cogrouped = query_tiles.cogroup(
        group_by_tile(
            wave_candidates,
            explode_range(num_query_blocks),
            F.col("column") - wave.start,
        )
    )
    return cogrouped.applyInArrow(
        lambda left, right: _search_tile(left, right, k), _SCORED_SCHEMA
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return a tile's top k results per query, keeping those that outrank `kth_score` and `kth_id` from earlier waves.

    Candidates are processed in id order, so a later candidate must strictly exceed the tile's current k-th score.
    """
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        tables = (queries, candidates.sort_by("vec_id"))
        query_ids, candidate_ids = (table["vec_id"].to_numpy() for table in tables)
        query_matrix, candidate_matrix = _to_matrices(
            [table["vector"].combine_chunks() for table in tables]
        )
        kth_scores = queries["kth_score"].fill_null(_INT64_INFO.min).to_numpy()
        kth_ids = queries["kth_id"].fill_null(_INT64_INFO.max).to_numpy()
        # Lower the thresholds to keep ties with earlier waves, which may still win on id.
        initial_thresholds = np.where(
            kth_scores > _INT64_INFO.min, kth_scores - 0.5, -np.inf
        )
        level_stats = [
            (
                segment_statistics(query_matrix, n),
                segment_statistics(candidate_matrix, n),
            )
            for n in SEGMENTS
        ]
        for row_start in range(0, len(query_matrix), _STRIP_QUERIES):
            rows = slice(row_start, row_start + _STRIP_QUERIES)
            top_k = np.empty((3, 0), np.int64)
            thresholds = initial_thresholds[rows]
            for column_start in range(0, len(candidate_matrix), _STRIP_CANDIDATES):
                columns = np.arange(
                    column_start,
                    min(column_start + _STRIP_CANDIDATES, len(candidate_matrix)),
                )
                pair_mask = query_ids[rows, None] != candidate_ids[columns]
                for query_stats, candidate_stats in level_stats:
                    pair_mask &= (
                        query_stats[rows] @ candidate_stats[columns].T
                        > thresholds[:, None]
                    )
                    column_mask = pair_mask.any(axis=0)
                    columns, pair_mask = columns[column_mask], pair_mask[:, column_mask]
                row_idx, column_idx = pair_mask.nonzero()
                scores = np.concatenate(
                    [
                        candidate_matrix[columns[mask]] @ vector
                        for vector, mask in zip(query_matrix[rows], pair_mask)
                    ]
                )
                scored = np.stack(
                    [
                        row_idx,
                        candidate_ids[columns[column_idx]],
                        scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64),
                    ]
                )
                top_k = _merge_top_k(
                    np.hstack([top_k, scored[:, scored[2] >= thresholds[row_idx]]]),
                    k,
                    thresholds,
                )
            kth_score = kth_scores[rows][top_k[0]]
            kth_id = kth_ids[rows][top_k[0]]
            top_k[0] = query_ids[rows][top_k[0]]
            results.append(
                top_k[
                    :,
                    (top_k[2] > kth_score)
                    | ((top_k[2] == kth_score) & (top_k[1] <= kth_id)),
                ]
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _merge_top_k(pairs: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep the top k (query, id, score) columns per query, and raise `thresholds` in place to the k-th scores."""
    pairs = pairs[:, np.lexsort((pairs[1], ~pairs[2], pairs[0]))]
    ranks = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
    kth_pairs = pairs[:, ranks == k - 1]
    thresholds[kth_pairs[0]] = kth_pairs[2]
    return pairs[:, ranks < k]


def _to_matrices(vector_arrays: list[pa.ListArray]) -> list[np.ndarray]:
    """Convert arrays of vectors to zero-padded matrices of equal width.

    Uses floats if they can represent every inner product exactly, and arbitrary-precision integers otherwise.
    """
    lengths = [vectors.value_lengths().to_numpy() for vectors in vector_arrays]
    width = max(1, *(row_lengths.max() for row_lengths in lengths))
    matrices = [np.zeros((len(vectors), width), np.int64) for vectors in vector_arrays]
    for matrix, vectors, row_lengths in zip(matrices, vector_arrays, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = vectors.flatten().to_numpy()
    score_bound = np.prod([np.linalg.norm(matrix, axis=1).max() for matrix in matrices])
    return [
        matrix.astype(float if score_bound < 2.0**52 else object) for matrix in matrices
    ]
