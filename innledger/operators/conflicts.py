"""Detect business rule violations in rows that were stored without enforcing those rules.

Inputs must be valid rows with unique keys. Stay ranges are inclusive, so checking in on another
guest's checkout day is a conflict.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.components import connected_components
from innledger.distributed.groups import lookup
from innledger.distributed.ranges import overlap_edges, overlapping_pairs
from innledger.functions.dates import sitting_range, stay_range
from innledger.operators.billing import with_stay_dates
from innledger.policy import MAX_SHIFTS_PER_DAY, SITTING_GAP_SECONDS
from innledger.schema import BOOKING, ROOM
from innledger.sources.scratch import materialize

SPOT_KEY = ("property_id", "spot_no")
TABLE_DAY_KEY = ("property_id", "dining_date", "table_no")


def room_conflicts(booking: DataFrame) -> DataFrame:
    """Return pairs of overlapping bookings for the same room, earlier request first, with their ``shared_days``."""
    return _find_overlapping_stays(
        booking, ROOM.key, "least(a.hi, b.hi) - greatest(a.lo, b.lo) + 1 AS shared_days"
    )


def parking_conflicts(
    parking: DataFrame, booking: DataFrame, compat: bool = False
) -> DataFrame:
    """Return pairs of overlapping bookings for the same parking spot, earlier request first.

    The legacy check only tests whether the earlier request's stay starts or ends during the later one,
    so it misses a later stay strictly contained in the earlier one. ``compat_missed`` flags those
    pairs, and ``compat`` excludes them.
    """
    pairs = _find_overlapping_stays(
        with_stay_dates(parking, booking),
        SPOT_KEY,
        "b.lo > a.lo AND b.hi < a.hi AS compat_missed",
    )
    return pairs.where("NOT compat_missed") if compat else pairs


def table_conflicts(
    dining: DataFrame, gap_seconds: int = SITTING_GAP_SECONDS
) -> DataFrame:
    """Return pairs of reservations for the same table and date at most ``gap_seconds`` apart, earlier time first."""
    reservations = dining.withColumns(sitting_range(gap_seconds))
    reservations = reservations.select(
        *TABLE_DAY_KEY, "seq", "lo", "hi", "time_s", "booking_id"
    )
    return overlapping_pairs(
        reservations, TABLE_DAY_KEY, bucket=2 * (gap_seconds + 1)
    ).selectExpr(
        *TABLE_DAY_KEY,
        "a.time_s AS time_a",
        "b.time_s AS time_b",
        "a.booking_id AS booking_a",
        "b.booking_id AS booking_b"
    )


def over_capacity(booking: DataFrame, room: DataFrame) -> DataFrame:
    """Return bookings with more guests than their room has beds."""
    with_beds = lookup(booking, room.select(*ROOM.key, "beds"), ROOM.key, "inner")
    return with_beds.where("guests > beds").select(
        *BOOKING.key, "room_no", "guests", "beds"
    )


def double_shifts(reception_shift: DataFrame) -> DataFrame:
    """Return receptionists assigned more than one slot at the same property on the same day."""
    return _find_over_quota(
        reception_shift, MAX_SHIFTS_PER_DAY["reception_shift"], "n_slots"
    )


def cleaning_overload(
    cleaning_shift: DataFrame, max_rooms: int = MAX_SHIFTS_PER_DAY["cleaning_shift"]
) -> DataFrame:
    """Return cleaners assigned more than ``max_rooms`` rooms at the same property on the same day."""
    return _find_over_quota(cleaning_shift, max_rooms, "n_rooms")


def conflict_clusters(booking: DataFrame, parking: DataFrame) -> DataFrame:
    """Label bookings in room or parking conflicts with the lowest ``seq`` and size of their connected component."""
    stays = materialize(
        booking.withColumns(stay_range()).select(
            *BOOKING.key, "room_no", "seq", "lo", "hi"
        )
    )
    parking_stays = lookup(
        parking.select(*SPOT_KEY, "booking_id"), stays, BOOKING.key, "inner"
    )
    edges = (
        overlap_edges(stays, ROOM.key)
        .drop("room_no")
        .unionByName(overlap_edges(parking_stays, SPOT_KEY).drop("spot_no"))
    )
    clusters = connected_components(edges, ["property_id"]).withColumnRenamed(
        "node", "seq"
    )
    return stays.join(clusters, "seq").selectExpr(
        *BOOKING.key, "component AS cluster_seq", "size AS cluster_size"
    )


def _find_overlapping_stays(
    df: DataFrame, resource_key: tuple[str, ...], metric_expr: str
) -> DataFrame:
    """Return overlapping stays per resource, evaluating ``metric_expr`` on the earlier request ``a`` and the later ``b``."""
    stays = df.withColumns(stay_range()).select(
        *resource_key, "seq", "lo", "hi", "booking_id"
    )
    return (
        overlapping_pairs(stays, resource_key)
        .selectExpr(
            *resource_key,
            "IF(a.seq < b.seq, a, b) AS a",
            "IF(a.seq < b.seq, b, a) AS b"
        )
        .selectExpr(
            *resource_key,
            "a.booking_id AS booking_a",
            "b.booking_id AS booking_b",
            metric_expr
        )
    )


def _find_over_quota(shifts: DataFrame, quota: int, count_column: str) -> DataFrame:
    daily_counts = shifts.groupBy("property_id", "employee_id", "shift_date").agg(
        F.count("*").alias(count_column)
    )
    return daily_counts.where(F.col(count_column) > quota)
