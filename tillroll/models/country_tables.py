"""Estimate each outlet's contingency table of shopper location by card country from incomplete data.

Cells are repartitioned by outlet once. Each iteration only computes row and column sums within those
partitions, so all iterations run in one stage. An outlet has at most one cell per pair of country codes.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.operators.archive import facet_items, newest_facet_documents

ITERATIONS = 10


def _outlet_window(*columns: str) -> WindowSpec:
    return Window.partitionBy("outlet_id", *columns)


def allocate_missing_countries(
    transactions: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Allocate rows missing one of the two countries across the observed cells that match the known one.

    Uses expectation maximisation: each iteration allocates them in proportion to the previous estimates.
    """

    def count_partial_rows(known: str, missing: str) -> Column:
        return F.sum(F.when(F.isnull(missing), F.col("observed")).otherwise(0)).over(
            _outlet_window(known)
        )

    cells = (
        transactions.filter("outlet_id IS NOT NULL")
        .groupBy("outlet_id", "sloc", "cic")
        .agg(F.count("*").alias("observed"))
        .repartition("outlet_id")
        .withColumns(
            {
                "only_sloc": count_partial_rows("sloc", "cic"),
                "only_cic": count_partial_rows("cic", "sloc"),
            }
        )
        .filter("sloc IS NOT NULL AND cic IS NOT NULL")
        .withColumn("estimated", F.col("observed").cast("double"))
    )
    allocation_rate = sum(
        F.col(f"only_{known}") / F.sum("estimated").over(_outlet_window(known))
        for known in ("sloc", "cic")
    )
    next_estimate = F.col("observed") + F.col("estimated") * allocation_rate
    for _ in range(iterations):
        cells = cells.withColumn("estimated", next_estimate)
    return cells.drop("only_sloc", "only_cic")


def estimate_pair_shares(
    archive: DataFrame, transactions: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Estimate the joint distribution from the facet summaries' two marginals by iterative proportional fitting.

    Each outlet is seeded with the global country pair counts in `transactions`, then scaled alternately to its
    own location and card-country marginals.
    """

    def collect_marginal(facet: str) -> Column:
        value = F.struct(
            F.col("name").alias(facet), F.col("target").alias(f"{facet}_target")
        )
        return F.collect_list(F.when(F.col("facet") == facet, value)).alias(
            f"{facet}_margin"
        )

    pair_counts = (
        transactions.filter("sloc IS NOT NULL AND cic IS NOT NULL")
        .groupBy("sloc", "cic")
        .count()
    )
    cells = (
        facet_items(newest_facet_documents(archive.filter("outlet_id IS NOT NULL")))
        .filter(F.col("facet").isin("sloc", "cic"))
        .groupBy("outlet_id", "facet", "name")
        .agg(F.sum("row_count").alias("row_count"))
        .repartition("outlet_id")
        .withColumn(
            "target",
            F.col("row_count") / F.sum("row_count").over(_outlet_window("facet")),
        )
        .groupBy("outlet_id")
        .agg(collect_marginal("sloc"), collect_marginal("cic"))
        .select("*", F.inline("sloc_margin"))
        .select("*", F.inline("cic_margin"))
        .join(pair_counts, ["sloc", "cic"], "left")
        .select(
            "outlet_id",
            "sloc",
            "cic",
            "sloc_target",
            "cic_target",
            (F.zeroifnull("count") + 1.0).alias("share"),
        )
        .repartition("outlet_id")
    )
    scaling_steps = [
        F.col("share")
        * F.col(f"{facet}_target")
        / F.sum("share").over(_outlet_window(facet))
        for facet in ("sloc", "cic")
    ]
    for scaled_share in scaling_steps * iterations:
        cells = cells.withColumn("share", scaled_share)
    return cells.select("outlet_id", "sloc", "cic", "share")
