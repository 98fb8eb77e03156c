"""Approximate aggregations using fixed-size sketches, built map-side so that only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import union_all
from innledger.functions.dates import month_start

# Exact up to 2^13 clients, and within about 1% (one standard error) beyond.
_THETA_LG_NOM_ENTRIES = 13
# Rank error is at most 1/2000 of the monthly bill count.
_QUANTILE_ACCURACY = 2000
# Count error is at most 3.5/8192 of the total request count.
_MAX_TRACKED_CLIENTS = 6000
# Map-side sketches are first merged in this many groups so that no single task receives them all.
_NUM_MERGE_GROUPS = 256


def approx_distinct_clients(booking: DataFrame) -> DataFrame:
    """Estimate distinct ``clients`` per property and arrival month, with subtotals and a grand total.

    Totals merge the monthly theta sketches instead of rescanning the bookings. A merged sketch
    depends only on the set of clients, so duplicates and row order do not affect the estimates.
    """
    monthly = booking.groupBy(
        "property_id", month_start("start_date").alias("month")
    ).agg(
        F.expr(
            f"theta_sketch_agg(xxhash64(client_id), {_THETA_LG_NOM_ENTRIES}) AS sketch"
        )
    )
    # A cube of empty input has no grand total. An all-null row guarantees the chain-level row without affecting its estimate.
    padded = union_all([monthly, booking.sparkSession.range(1).select()])
    return (
        padded.cube("property_id", "month")
        .agg(
            F.expr(
                "get(array('property_month', 'property', 'month', 'chain'), int(grouping_id())) AS level"
            ),
            F.expr(
                f"theta_sketch_estimate(theta_union_agg(sketch, {_THETA_LG_NOM_ENTRIES})) AS clients"
            ),
        )
        .where("clients > 0 OR level = 'chain'")
        .select("level", "property_id", "month", "clients")
    )


def approx_bill_quantiles(
    folio: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the number of ``bills`` and the approximate ``total`` at each ``percentile`` per checkout month."""
    quantiles = F.percentile_approx(
        "total", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    by_month = folio.groupBy(month_start("end_date").alias("month"))
    monthly = by_month.agg(F.count("*").alias("bills"), quantiles.alias("totals"))
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "totals")
    ).alias("percentile", "total")
    return monthly.select("month", "bills", exploded_quantiles).select(
        "month", "percentile", "bills", "total"
    )


def approx_frequent_clients(booking: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find clients with at least ``min_share`` of all ``requests`` in a single pass. Shares are accurate to 0.0005."""
    top_k_expr = f"approx_top_k_estimate(sketch, {min(int(1 / min_share) + 1, _MAX_TRACKED_CLIENTS)})"
    return (
        booking.withColumn("merge_group", F.spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(client_id, {_MAX_TRACKED_CLIENTS}) AS sketch"
            ),
            F.count("*").alias("seen"),
        )
        # Group by a constant so that empty input yields no rows instead of an empty merge, which Spark rejects.
        .groupBy(F.lit("chain"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_CLIENTS}) AS sketch"),
            F.sum("seen").alias("seen"),
        )
        .selectExpr("seen", f"inline({top_k_expr}) AS (client_id, requests)")
        .where(F.col("requests") >= F.col("seen") * min_share)
        .drop("seen")
    )
