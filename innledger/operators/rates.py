"""Room rate history. ``changes`` holds ``rate_changes`` rows, each effective from its ``entered_at``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup, union_all
from innledger.distributed.running import (
    OrderedGroups,
    following,
    previous_non_null,
    running_sum,
)
from innledger.functions.dates import nights
from innledger.functions.money import money
from innledger.schema import BOOKING, ROOM


def room_rate_history(room: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of room rates, with numbered versions valid over ``[valid_from, valid_to)``."""
    initial_rates = room.select(*ROOM.key, "nightly_rate")
    prices = union_all([initial_rates, _get_price_points(room, changes)])
    ordered = OrderedGroups.of(prices, ROOM.key, ["entered_at"]).with_columns(
        old_rate=previous_non_null("nightly_rate")
    )
    versions = ordered.where("NOT old_rate <=> nightly_rate")
    return versions.with_columns(
        version=running_sum("1"), valid_to=following("entered_at")
    ).rows.selectExpr(
        *ROOM.key,
        "int(version) AS version",
        "nightly_rate",
        "entered_at AS valid_from",
        "valid_to"
    )


def price_at_entry(
    booking: DataFrame, room: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each booking's room rate at entry, the current rate, and the resulting ``drift`` in its gross amount.

    The as-of join unions bookings and prices into one timeline per room to avoid a many-to-many join.
    """
    prices = _get_price_points(room, changes)
    booking_events = booking.select(
        *ROOM.key, "entered_at", "booking_id", nights().alias("nights")
    )
    # Price rows have a null booking_id, so they sort before bookings with the same timestamp.
    timeline = OrderedGroups.of(
        union_all([prices, booking_events]), ROOM.key, ["entered_at", "booking_id"]
    )
    priced_bookings = timeline.with_columns(
        rate_then=previous_non_null("nightly_rate")
    ).rows.where("booking_id IS NOT NULL")

    latest_rates = prices.groupBy(*ROOM.key).agg(
        F.max_by("nightly_rate", "entered_at").alias("rate_now")
    )
    room_rates = room.selectExpr(*ROOM.key, "nightly_rate AS opening_rate").join(
        latest_rates, list(ROOM.key), "left"
    )
    rate_cols = {
        "entry_rate": F.coalesce("rate_then", "opening_rate"),
        "current_rate": F.coalesce("rate_now", "opening_rate"),
    }
    drift = money("nights * (current_rate - entry_rate)").alias("drift")
    return (
        lookup(priced_bookings, room_rates, ROOM.key, "inner")
        .withColumns(rate_cols)
        .select(*BOOKING.key, *rate_cols, drift)
    )


def _get_price_points(room: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate rate changes by room and timestamp, keeping the highest ``seq``, and drop unknown rooms."""
    price_points = changes.groupBy(*ROOM.key, "entered_at").agg(
        F.max_by("nightly_rate", "seq").alias("nightly_rate")
    )
    return lookup(price_points, room.select(*ROOM.key), ROOM.key, "left_semi")
