"""Find each outlet's most similar peers by approximate nearest neighbour search.

Outlets are compared by the cosine similarity of their counts per dimension value. The search has two phases:

1. Sort outlets by several independent random-hyperplane LSH signatures (Charikar, 2002). Similar outlets
   sort close together, so an outlet's neighbours in each sort order become its candidates.
2. Refine with NN-Descent (Dong, Charikar and Li, 2011): compare each outlet with the top peers of its top
   peers. Peer lists have a fixed length, and iteration stops when they no longer improve.

Each iteration is linear in the number of outlets, even if a third of them have the same profile. Peer
selection is approximate, but every reported similarity is exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.joins import salted_lookup_join
from tillroll.schema import DIMENSIONS
from tillroll.sources.scratch import materialise

_NUM_SORT_ORDERS = 12
_NUM_HYPERPLANES = 32
# Approximate maximum number of outlets per sorted block.
_BLOCK_SIZE = 4096


def build_outlet_profiles(transactions: DataFrame) -> DataFrame:
    """Build each outlet's `profile`, a map from `dimension:value` to its count, and that vector's L2 `norm`."""
    count = F.col("count").cast("double")
    entry = F.struct(F.concat_ws(":", "dimension", "value"), count)
    return (
        transactions.filter("outlet_id IS NOT NULL")
        .unpivot("outlet_id", list(DIMENSIONS), "dimension", "value")
        .filter("value IS NOT NULL")
        .groupBy("outlet_id", "dimension", "value")
        .count()
        .groupBy("outlet_id")
        .agg(
            F.map_from_entries(F.collect_list(entry)).alias("profile"),
            F.sqrt(F.sum(count * count)).alias("norm"),
        )
    )


def find_nearest_peers(
    transactions: DataFrame,
    num_peers: int = 5,
    tolerance: float = 0.01,
    min_converged_share: float = 0.97,
) -> DataFrame:
    """Return each outlet's `num_peers` most similar outlets (all others if there are fewer), ranked by `place`.

    Stops once at least `min_converged_share` of the ranked similarities are within `tolerance` of the previous iteration.
    """
    profiles = materialise(build_outlet_profiles(transactions))
    top_k = 4 * num_peers
    is_reported = F.col("place") <= num_peers
    top_peers = materialise(
        _select_top_peers(_sorted_neighbour_pairs(profiles, num_peers), profiles, top_k)
    )
    while True:
        previous = top_peers
        top_peers = materialise(
            _select_top_peers(_expand_two_hop_pairs(top_peers), profiles, top_k)
        )
        if (
            _unchanged_share(previous.filter(is_reported), top_peers, tolerance)
            >= min_converged_share
        ):
            return top_peers.filter(is_reported)


def _sorted_neighbour_pairs(profiles: DataFrame, radius: int) -> DataFrame:
    """Pair each outlet with the `radius` outlets on either side of it in every sort order."""
    # Each bit of a feature's hash gives the sign of one hyperplane's coefficient for that feature.
    signature_bits = (
        f"if(sum(if(bit_get(leans, {bit}) = 1, count, -count)) > 0, {1 << bit}L, 0L)"
        for bit in range(_NUM_HYPERPLANES)
    )
    neighbour_window = (
        Window.partitionBy("region", "stretch")
        .orderBy("signature", "outlet_id")
        .rowsBetween(-radius, radius)
    )
    # Fallback candidates for an outlet that falls in a very small block in every sort order.
    fallback_ids = [
        row.outlet_id
        for row in profiles.select("outlet_id").orderBy("outlet_id").take(radius + 1)
    ]
    candidates = F.array_distinct(F.flatten(F.collect_list("candidates")))
    padded_candidates = F.array_union(
        candidates, F.lit(fallback_ids).cast("array<string>")
    )
    prefix_bits = (profiles.count() // _BLOCK_SIZE).bit_length()
    signatures = materialise(
        profiles.select("outlet_id", F.explode("profile").alias("feature", "count"))
        .withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(_NUM_SORT_ORDERS))))
        .withColumn("leans", F.xxhash64("feature", "order"))
        .groupBy("order", "outlet_id")
        .agg(F.expr(" + ".join(signature_bits)).alias("signature"))
        .withColumn(
            "region",
            F.xxhash64(
                "order", F.shiftright("signature", _NUM_HYPERPLANES - prefix_bits)
            ),
        )
    )
    return (
        salted_lookup_join(
            signatures, signatures.groupBy("region").count(), "region", "outlet_id"
        )
        .withColumn(
            "stretch",
            F.pmod(
                F.xxhash64("outlet_id", "order"), F.ceil(F.col("count") / _BLOCK_SIZE)
            ),
        )
        .withColumn("candidates", F.collect_list("outlet_id").over(neighbour_window))
        .groupBy("outlet_id")
        .agg(
            F.when(F.size(candidates) > radius, candidates)
            .otherwise(padded_candidates)
            .alias("candidates")
        )
        .select("outlet_id", F.explode("candidates").alias("peer_id"))
    )


def _expand_two_hop_pairs(top_peers: DataFrame) -> DataFrame:
    pairs = top_peers.select("outlet_id", "peer_id")
    return pairs.union(
        pairs.toDF("outlet_id", "via")
        .join(pairs.toDF("via", "peer_id"), "via")
        .drop("via")
    )


def _select_top_peers(pairs: DataFrame, profiles: DataFrame, top_k: int) -> DataFrame:
    """Score each distinct pair once, emit it in both directions, and keep the `top_k` peers per outlet."""
    products = F.map_zip_with(
        "profile", "other_profile", lambda _, left, right: F.zeroifnull(left * right)
    )
    dot = F.aggregate(
        F.map_values(products), F.lit(0.0), lambda total, product: total + product
    )
    # Break ties by hash so that identical outlets do not all select the same few peers.
    rank_window = Window.partitionBy("outlet_id").orderBy(
        F.desc("similarity"), F.xxhash64("outlet_id", "peer_id")
    )
    return (
        pairs.filter("outlet_id != peer_id")
        .selectExpr(
            "least(outlet_id, peer_id) AS one", "greatest(outlet_id, peer_id) AS other"
        )
        .distinct()
        .join(profiles.toDF("one", "profile", "norm"), "one")
        .join(profiles.toDF("other", "other_profile", "other_norm"), "other")
        .withColumn(
            "similarity",
            F.least(dot / (F.col("norm") * F.col("other_norm")), F.lit(1.0)),
        )
        .selectExpr(
            "stack(2, one, other, other, one) AS (outlet_id, peer_id)", "similarity"
        )
        .select(
            "outlet_id",
            F.row_number().over(rank_window).alias("place"),
            "peer_id",
            "similarity",
        )
        .filter(F.col("place") <= top_k)
    )


def _unchanged_share(
    previous: DataFrame, current: DataFrame, tolerance: float
) -> float:
    joined = previous.withColumnRenamed("similarity", "before").join(
        current, ["outlet_id", "place"]
    )
    share = joined.agg(
        F.avg((F.col("similarity") - F.col("before") <= tolerance).cast("double"))
    ).first()[0]
    return 1.0 if share is None else share
