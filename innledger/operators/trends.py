"""Monthly metrics over admitted bookings: earned room revenue and client retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.functions.money import money
from innledger.operators.occupancy import count_rooms


def earned_room_revenue(booking: DataFrame, room: DataFrame) -> DataFrame:
    """Return monthly nights sold, nights available and revenue per property, from its first night sold to its last.

    Cumulative revenue for the first k of a stay's n nights is ``room_charge`` times k / n, rounded to cents, so
    monthly revenue sums exactly to the charges. Each stay is exploded into one row per month, not per night.
    """

    def cumulative_cents_sql(nights_col: str) -> str:
        return f"(200 * room_charge * {nights_col} + nights) DIV (2 * nights)"

    monthly_sales = (
        booking.selectExpr("*", _explode_months_sql("start_date", "end_date - 1"))
        .selectExpr(
            "property_id",
            "month",
            "room_charge",
            "datediff(end_date, start_date) AS nights",
            "greatest(datediff(month, start_date), 0) AS earlier",
            "least(datediff(last_day(month), start_date) + 1, nights) AS so_far",
        )
        .groupBy("property_id", "month")
        .agg(
            F.expr("sum(so_far - earlier) AS nights_sold"),
            F.expr(
                f"sum({cumulative_cents_sql('so_far')} - {cumulative_cents_sql('earlier')}) AS cents"
            ),
        )
    )
    month_ranges = monthly_sales.groupBy("property_id").agg(
        F.min("month").alias("first"), F.max("month").alias("last")
    )
    calendar = month_ranges.join(count_rooms(room), "property_id").selectExpr(
        "*", _explode_months_sql("first", "last")
    )
    months = calendar.join(monthly_sales, ["property_id", "month"], "left").fillna(
        0, ["nights_sold", "cents"]
    )
    return months.withColumn(
        "nights_available", F.expr("rooms * day(last_day(month))")
    ).select(
        "property_id",
        "month",
        "nights_sold",
        "nights_available",
        money("cents * 0.01").alias("revenue"),
        F.expr("try_divide(cents, 100D * nights_sold) AS average_rate"),
        F.expr("cents / (100D * nights_available) AS revenue_per_room"),
    )


def client_retention(booking: DataFrame) -> DataFrame:
    """Return monthly retention per ``cohort`` (month of first visit), up to the latest visit across all properties.

    ``active`` counts the cohort's clients who start a visit in that month. ``returned`` is the cumulative count
    of clients who, by the end of that month, have started a visit on a later day than their first.
    """
    # Deduplicate per client and day so the date range bounds each window partition, even for high-volume agencies.
    visits = booking.select("client_id", "start_date").distinct()
    client_window = "OVER (PARTITION BY client_id ORDER BY start_date)"
    visits = visits.selectExpr(
        f"trunc(first(start_date) {client_window}, 'month') AS cohort",
        "trunc(start_date, 'month') AS month",
        f"row_number() {client_window} AS visit",
        f"lag(start_date) {client_window} AS previous",
    )
    counts = visits.groupBy("cohort", "month").agg(
        F.expr("count_if(visit = 1) AS new"),
        F.expr("count_if(nvl(previous < month, true)) AS active"),
        F.expr("count_if(visit = 2) AS back"),
    )
    cohorts = counts.where("month = cohort").selectExpr("cohort", "new AS cohort_size")
    cohorts = cohorts.withColumn("latest", booking.agg(F.max("start_date")).scalar())
    calendar = cohorts.selectExpr(
        "cohort", "cohort_size", _explode_months_sql("cohort", "latest")
    )
    return calendar.join(counts, ["cohort", "month"], "left").selectExpr(
        "cohort",
        "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_after",
        "cohort_size",
        "nvl(active, 0) AS active",
        "sum(back) OVER (PARTITION BY cohort ORDER BY month) AS returned",
    )


def _explode_months_sql(start: str, end: str) -> str:
    """Build SQL that explodes an inclusive date range by ``month``. Unlike a date ``sequence``, it needs no time zone."""
    offsets = f"sequence(0, 12 * (year({end}) - year({start})) + month({end}) - month({start}))"
    return f"explode(transform({offsets}, step -> add_months(trunc({start}, 'month'), step))) AS month"
