"""Segment outlets by channel and shopper mix using k-means clustering.

Centres are initialised to the means of equal-width bins of the point-of-sale share, the split an analyst
would make manually. A k-means step never increases the squared error, so the result is at least as good as
that baseline, and it is deterministic. MLlib's k-means guarantees neither, as it is initialised randomly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.shoppers import is_cross_border, is_new
from tillroll.schema import DOUBLE, INT, build_schema
from tillroll.sources.store import DayStore
from tillroll.sources.tables import create_literal_df

FEATURES = ("pos_share", "new_share", "cross_border_share", "home_share")
CENTRE_SCHEMA = build_schema(segment=INT, **dict.fromkeys(FEATURES, DOUBLE))

Centres = Sequence[Sequence[float]]


def build_outlet_features(transactions: DataFrame) -> DataFrame:
    """Compute each outlet's shares of point-of-sale, new and cross-border shoppers, and of its top shopper location."""
    conditions = {
        "pos_share": F.col("cha") == "POS",
        "new_share": is_new(),
        "cross_border_share": is_cross_border(),
    }
    return (
        transactions.filter("outlet_id IS NOT NULL")
        .groupBy("outlet_id", "sloc")
        .agg(
            F.count("*").alias("rows"),
            F.count("sloc").alias("located"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .groupBy("outlet_id")
        .agg(
            *((F.sum(name) / F.sum("rows")).alias(name) for name in conditions),
            (F.max("located") / F.sum("rows")).alias("home_share"),
        )
    )


def fit_centres(
    features: DataFrame,
    num_segments: int = 5,
    max_iterations: int = 30,
    tolerance: float = 1e-3,
) -> Centres:
    """Fit at most `num_segments` centres. Each iteration is one aggregation that returns a row per centre.

    Stops once the relative decrease in squared error is at most `tolerance`.
    """
    pos_bin = sum(
        (
            F.when(F.col("pos_share") >= edge / num_segments, 1).otherwise(0)
            for edge in range(1, num_segments)
        ),
        F.lit(0),
    )
    centres, error = _recompute_centres(features.withColumn("segment", pos_bin))
    while 0 < len(centres) < num_segments:
        farthest = (
            assign_segments(features, centres)
            .orderBy(F.desc("distance"), "outlet_id")
            .first()
        )
        if farthest.distance == 0:
            break
        centres.append([farthest[name] for name in FEATURES])
    for _ in range(max_iterations if centres else 0):
        previous_error = error
        centres, error = _recompute_centres(assign_segments(features, centres))
        if previous_error - error <= tolerance * previous_error:
            break
    return centres


def assign_segments(features: DataFrame, centres: Centres) -> DataFrame:
    """Add the `segment` of the nearest centre and the Euclidean `distance` to it."""
    if not centres:
        return features.withColumns(
            {"segment": F.lit(None).cast(INT), "distance": F.lit(None).cast(DOUBLE)}
        )

    def build_distance_sql(segment: int, centre: Sequence[float]) -> str:
        squared_distance = " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(FEATURES, centre, strict=True)
        )
        return f"struct(sqrt({squared_distance}) AS distance, {segment} AS segment)"

    nearest = F.expr(
        f"array_min(array({', '.join(build_distance_sql(*entry) for entry in enumerate(centres))}))"
    )
    return features.withColumns(
        {"segment": nearest["segment"], "distance": nearest["distance"]}
    )


def save_centres(store: DayStore, centres: Centres) -> None:
    """Overwrite the stored model with `centres`."""
    rows = [
        dict(zip(CENTRE_SCHEMA.names, (segment, *centre), strict=True))
        for segment, centre in enumerate(centres)
    ]
    store.replace_all(create_literal_df(store.spark, rows, CENTRE_SCHEMA))


def load_centres(store: DayStore) -> Centres:
    """Load the stored centres, ordered by segment."""
    return [[row[name] for name in FEATURES] for row in sorted(store.read().collect())]


def centre_store(spark: SparkSession, path: str) -> DayStore:
    """Return the store that persists the centres, so that new outlets can be assigned later."""
    return DayStore(spark, path, CENTRE_SCHEMA)


def _recompute_centres(assignments: DataFrame) -> tuple[list[list[float]], float]:
    """Return the mean of each non-empty segment and the total within-cluster sum of squares."""
    squared_error = F.expr(
        f"count(*) * ({' + '.join(f'var_pop({name})' for name in FEATURES)})"
    )
    rows = sorted(
        assignments.groupBy("segment")
        .agg(squared_error, *map(F.avg, FEATURES))
        .collect()
    )
    return [list(row[2:]) for row in rows], sum(row[1] for row in rows)
