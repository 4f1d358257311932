"""Predict the card-issuing country of a transaction from its other fields.

The model is a back-off rule table: it uses the most specific context in which one country has a significant lead.
Training and scoring use only counts and joins, so it scales to any number of outlets. A context
not seen in training falls back to a more general one.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.instants import timestamp_literal
from tillroll.functions.joins import null_safe_join, salted_lookup_join
from tillroll.schema import DOUBLE, INT, STRING, build_schema
from tillroll.sources.store import DayStore

FEATURES = ("sloc", "cur", "outlet_id", "cha", "sty")

# Features used at each back-off level, most specific first. Null is treated as a regular value.
LEVELS = (
    FEATURES,
    ("sloc", "cur", "outlet_id"),
    ("sloc", "outlet_id"),
    ("sloc", "cur"),
    ("sloc",),
    ("sloc",),
    (),
)

# The last two levels are fallbacks that need no significant lead: the shopper's country, then the most frequent one.
_OWN_COUNTRY = len(LEVELS) - 2
_COMMONEST = len(LEVELS) - 1

# A lead over the runner-up is significant above this many standard deviations, assuming both are equally likely.
_MIN_WINNING_MARGIN = 2

RULE_SCHEMA = build_schema(
    level=INT,
    **dict.fromkeys(FEATURES, STRING),
    predicted_cic=STRING,
    confidence=DOUBLE,
)


class Accuracy(NamedTuple):
    """Holdout accuracy of the model and of a baseline that predicts the shopper's location."""

    held_out: int
    model: float | None
    location_rule: float | None


def rule_store(spark: SparkSession, path: str) -> DayStore:
    """Return the store that persists the rules for later scoring."""
    return DayStore(spark, path, RULE_SCHEMA)


def split_for_training(
    transactions: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (known card country, timestamp before `cutoff`) and all remaining rows."""
    is_training = (
        F.isnotnull("cic") & (F.col("ts") < timestamp_literal(cutoff))
    ).eqNullSafe(True)
    return transactions.filter(is_training), transactions.filter(~is_training)


def fit_rules(training: DataFrame) -> DataFrame:
    """Fit rules on rows with a known card country. Confidence is the top country's smoothed share."""
    votes = (
        training.groupBy(*FEATURES, "cic")
        .count()
        .select(_explode_contexts(), "cic", "count")
        .groupBy("level", *FEATURES, "cic")
        .agg(F.sum("count").alias("votes"))
    )
    ranking = F.sort_array(
        F.collect_list(F.struct((-F.col("votes")).alias("rank"), "cic", "votes"))
    )
    winner = F.col("ranking")[0]
    runner_up_votes = F.zeroifnull(F.get("ranking", 1)["votes"])
    is_significant = winner["votes"] - runner_up_votes > _MIN_WINNING_MARGIN * F.sqrt(
        winner["votes"] + runner_up_votes
    )
    learned_rules = (
        votes.groupBy("level", *FEATURES)
        .agg(ranking.alias("ranking"), F.sum("votes").alias("rows"))
        .filter(is_significant | (F.col("level") == _COMMONEST))
        .withColumns(
            {
                "predicted_cic": winner["cic"],
                "confidence": (winner["votes"] + 1) / (F.col("rows") + 2),
            }
        )
        .select(*RULE_SCHEMA.names)
    )
    own_country_rules = (
        training.select("cic")
        .distinct()
        .selectExpr(
            f"{_OWN_COUNTRY} AS level",
            "cic AS sloc",
            "cic AS predicted_cic",
            "0.5D AS confidence",
        )
    )
    return learned_rules.filter(F.col("level") != _OWN_COUNTRY).unionByName(
        own_country_rules, allowMissingColumns=True
    )


def predict(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `predicted_cic` and `confidence`. Each distinct set of features is looked up only once."""
    features = F.struct(*FEATURES).alias("features")
    lookup_keys = (
        transactions.select(*FEATURES).distinct().select(features, _explode_contexts())
    )
    predictions = (
        null_safe_join(lookup_keys, rules, ["level", *FEATURES])
        .groupBy("features")
        .agg(F.min_by(F.struct("predicted_cic", "confidence"), "level").alias("answer"))
        .select("features", "answer.*")
    )
    return salted_lookup_join(
        transactions.select("*", features), predictions, "features", "order_id"
    ).drop("features")


def evaluate_accuracy(predictions: DataFrame, rules: DataFrame) -> Accuracy:
    """Compute model and baseline accuracy on rows with a known card country."""
    most_frequent_country = (
        rules.filter(F.col("level") == _COMMONEST)
        .agg(F.min("predicted_cic"))
        .first()[0]
    )
    prediction_columns = (
        F.col("predicted_cic"),
        F.coalesce("sloc", F.lit(most_frequent_country)),
    )
    accuracies = (
        F.avg((prediction == F.col("cic")).cast("double"))
        for prediction in prediction_columns
    )
    return Accuracy(
        *predictions.filter("cic IS NOT NULL").agg(F.count("*"), *accuracies).first()
    )


def _explode_contexts() -> Column:
    """Explode a row into one context per back-off level, with the level's unused features set to null."""

    def build_context_sql(level: int) -> str:
        fields = (
            name if name in LEVELS[level] else f"CAST(NULL AS STRING) AS {name}"
            for name in FEATURES
        )
        return f"struct({level} AS level, {', '.join(fields)})"

    return F.expr(
        f"inline(array({', '.join(map(build_context_sql, range(len(LEVELS))))}))"
    )
