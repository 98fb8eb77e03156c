"""Guest and owner reports. ``folio`` is a DataFrame of bills, as returned by ``booking_folio``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innledger import policy
from innledger.distributed.groups import lookup, union_all
from innledger.distributed.running import number_rows
from innledger.functions.dates import Period, month_start
from innledger.functions.money import discounted, money, sum_money
from innledger.operators.billing import client_offers
from innledger.operators.payroll import salary_roster
from innledger.schema import BOOKING

_NAME_COLUMNS = ("first_name", "last_name")
_STAY_COLUMNS = ("property_id", "start_date", "end_date", "room_no", "total")


def checkout_total(
    folio: DataFrame, property_id: int, room_no: int, start_date: date, end_date: date
) -> DataFrame:
    """Return the total due for a single stay."""
    matches_room = (F.col("property_id") == property_id) & (F.col("room_no") == room_no)
    matches_dates = (F.col("start_date") == start_date) & (
        F.col("end_date") == end_date
    )
    return folio.where(matches_room & matches_dates).select("total")


def checkout_totals(folio: DataFrame, checkout_period: Period) -> DataFrame:
    """Return the total due for each stay that ends in the period."""
    return folio.where(checkout_period.holds("end_date")).select(
        *BOOKING.key, "room_no", "start_date", "end_date", "total"
    )


def client_history(folio: DataFrame, client_id: str) -> DataFrame:
    """Return one client's stays in chronological order."""
    return (
        folio.where(F.col("client_id") == client_id)
        .orderBy("start_date", "seq")
        .select(*_STAY_COLUMNS)
    )


def build_client_histories(folio: DataFrame) -> DataFrame:
    """Number each client's stays chronologically as ``stay_no``. Hot keys, such as agencies, are numbered in parallel."""
    stays = number_rows(
        folio.select("client_id", "seq", *_STAY_COLUMNS),
        ["client_id"],
        ["start_date", "seq"],
        "stay_no",
    )
    return stays.select("client_id", "stay_no", *_STAY_COLUMNS)


def period_revenue(
    folio: DataFrame, period: Period, by: Sequence[str] = ("property_id",)
) -> DataFrame:
    """Sum ``revenue`` for stays fully within the period. ``by=()`` returns a single row, null if no stays match."""
    return (
        folio.where(period.holds_stay())
        .groupBy(*by)
        .agg(money("sum(total)").alias("revenue"))
    )


def period_guests(
    booking: DataFrame, period: Period, by: Sequence[str] = ("property_id",)
) -> DataFrame:
    """Count ``guests`` and ``bookings`` for stays fully within the period. Groups with no match get null and 0."""
    in_period = period.holds_stay()
    return booking.groupBy(*by).agg(
        F.sum(F.when(in_period, F.col("guests"))).alias("guests"),
        F.count_if(in_period).alias("bookings"),
    )


def high_spenders(
    client: DataFrame,
    folio: DataFrame,
    threshold: float = policy.HIGH_SPEND_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct names of clients with any bill above ``threshold``. Clients with the same name share a row."""
    spenders = (
        folio.where(F.col("total") > threshold).select(*by, "client_id").distinct()
    )
    return (
        lookup(spenders, client, ["client_id"], "inner")
        .select(*by, *_NAME_COLUMNS)
        .distinct()
    )


def both_services(
    client: DataFrame, booking: DataFrame, parking: DataFrame, dining: DataFrame
) -> DataFrame:
    """Return one row per booking that used both parking and dining, sorted by client last name."""
    join_keys = list(BOOKING.key)
    for service in (parking, dining):
        booking = booking.join(service.select(*join_keys).distinct(), join_keys)
    return with_client_names(client, booking)


def with_client_names(client: DataFrame, booking: DataFrame) -> DataFrame:
    """Return the client name and booking key for each booking, sorted by last name."""
    joined = lookup(booking, client, ["client_id"], "inner").select(
        *_NAME_COLUMNS, *BOOKING.key
    )
    return joined.orderBy("last_name", "first_name", *BOOKING.key)


def with_service_counts(
    booking: DataFrame, parking: DataFrame, dining: DataFrame
) -> DataFrame:
    """Add each booking's parking and dining record counts as ``spots`` and ``meals``."""
    for count_col, service in (("spots", parking), ("meals", dining)):
        booking = booking.join(
            service.groupBy(*BOOKING.key).agg(F.count("*").alias(count_col)),
            list(BOOKING.key),
            "left",
        )
    return booking.fillna(0, ["spots", "meals"])


def owner_reports(
    properties: DataFrame,
    folio: DataFrame,
    client: DataFrame,
    staff: DataFrame,
    revenue_period: Period,
    guest_period: Period,
    threshold: float,
) -> dict[str, DataFrame]:
    """Build the owner reports. Summary column names use the revenue period's start year and guest period's start month."""
    spenders = high_spenders(client, folio, threshold, by=["property_id"])
    year = revenue_period.first.year
    month = f"{guest_period.first:%B}".lower()
    column_aliases = {
        "revenue": f"revenue_{year}",
        "guests": f"{month}_guests",
        "bookings": f"{month}_bookings",
    }
    return {
        "summary": owner_summary(
            properties, folio, spenders, revenue_period, guest_period
        ).withColumnsRenamed(column_aliases),
        "high_spenders": spenders,
        "both_services": with_client_names(
            client, folio.where("spots > 0 AND meals > 0")
        ),
        "salary_roster": salary_roster(staff),
    }


def owner_summary(
    properties: DataFrame,
    folio: DataFrame,
    spenders: DataFrame,
    revenue_period: Period,
    guest_period: Period,
) -> DataFrame:
    """Return key metrics for each row of ``properties``. ``spenders`` holds the high spender names per property."""
    in_guest_period = guest_period.holds_stay()
    metrics = (
        folio.withColumn("counted", F.when(revenue_period.holds_stay(), F.col("total")))
        .groupBy("property_id")
        .agg(
            money("sum(counted)").alias("revenue"),
            F.sum(F.when(in_guest_period, F.col("guests"))).alias("guests"),
            F.count_if(in_guest_period).alias("bookings"),
            F.expr("count_if(spots > 0 AND meals > 0) AS both_services"),
        )
    )
    spender_counts = spenders.groupBy("property_id").agg(
        F.count("*").alias("high_spender_names")
    )
    count_cols = ["bookings", "high_spender_names", "both_services"]
    summary = properties.join(metrics, "property_id", "left").join(
        spender_counts, "property_id", "left"
    )
    return summary.select("property_id", "revenue", "guests", *count_cols).fillna(
        0, count_cols
    )


def top_clients(folio: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` clients per property by ``spend``, breaking ties by lowest ``client_id``."""
    client_spend = folio.groupBy("property_id", "client_id").agg(
        F.count("*").alias("stays"), sum_money("total").alias("spend")
    )
    rank = F.row_number().over(
        Window.partitionBy("property_id").orderBy(F.desc("spend"), "client_id")
    )
    ranked = client_spend.withColumn("place", rank).where(F.col("place") <= top_n)
    return ranked.select("property_id", "place", "client_id", "stays", "spend")


def loyalty_offers(
    booking: DataFrame, client: DataFrame, discount: DataFrame
) -> DataFrame:
    """Return clients whose visit counts qualify them for a larger discount than their current offer."""
    yearly_visits = booking.groupBy("client_id", F.year("start_date")).count()
    visits = yearly_visits.groupBy("client_id").agg(
        F.sum("count").alias("bookings"), F.max("count").alias("best_year_visits")
    )
    earned_pct_expr = f"""CASE WHEN best_year_visits > {policy.FREQUENT_VISITS} THEN {policy.FREQUENT_PCT}S
                      WHEN bookings > {policy.REGULAR_BOOKINGS} THEN {policy.REGULAR_PCT}S END"""
    offers = client_offers(client, discount, "left").selectExpr(
        "client_id", "coalesce(offer_pct, 0S) AS current_pct"
    )
    return (
        visits.withColumn("earned_pct", F.expr(earned_pct_expr))
        .join(offers, "client_id")
        .where("earned_pct > current_pct")
    )


def promotion_cost(priced_bookings: DataFrame, promotion: DataFrame) -> DataFrame:
    """Return each promotion's usage and its ``cost`` on ``decisive`` bookings, where it exceeded the client's offer.

    ``priced_bookings`` is the output of ``room_charges``.
    """
    usage = (
        priced_bookings.fillna(0, ["offer_pct"])
        .withColumn("charge_without", discounted("gross", "offer_pct"))
        .groupBy("promo_date")
        .agg(
            F.count("*").alias("bookings"),
            sum_money("gross").alias("gross"),
            F.expr("count_if(promotion_pct > offer_pct) AS decisive"),
            sum_money("charge_without - room_charge").alias("cost"),
        )
    )
    return promotion.select("promo_date").join(usage, "promo_date", "left").fillna(0)


def monthly_margin(folio: DataFrame, shifts: DataFrame) -> DataFrame:
    """Roll up revenue (by checkout month), shift pay and margin to each ``level``: month, property and chain."""
    revenue = folio.select(
        "property_id",
        month_start("end_date").alias("month"),
        F.col("total").alias("revenue"),
    )
    wages = shifts.select(
        "property_id",
        month_start("shift_date").alias("month"),
        F.col("pay").alias("labour"),
    )
    agg_exprs = [sum_money(name).alias(name) for name in ("revenue", "labour")]
    monthly = (
        union_all([revenue, wages]).groupBy("property_id", "month").agg(*agg_exprs)
    )
    # A rollup of empty input has no grand total. An all-null row guarantees the chain-level row without affecting its sums.
    padded = union_all([monthly, folio.sparkSession.range(1).select()])
    level_expr = "element_at(map(0L, 'month', 1L, 'property', 3L, 'chain'), grouping_id()) AS level"
    return (
        padded.rollup("property_id", "month")
        .agg(F.expr(level_expr), *agg_exprs)
        .where("property_id IS NOT NULL OR level = 'chain'")
        .select(
            "level",
            "property_id",
            "month",
            "revenue",
            "labour",
            money("revenue - labour").alias("margin"),
        )
    )
