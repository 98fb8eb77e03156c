"""Room occupancy, availability and cleaning reports. Inputs are valid rows with unique keys.

Rows are aggregated by day before any window function, so window partitions are bounded by the number of days.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup, union_all
from innledger.distributed.ranges import free_ranges
from innledger.functions.dates import Period, stay_range
from innledger.schema import BOOKING, ROOM

_EPOCH = date(1970, 1, 1)


def count_rooms(room: DataFrame) -> DataFrame:
    return room.groupBy("property_id").agg(F.count("*").alias("rooms"))


def compute_nightly_occupancy(booking: DataFrame, room: DataFrame) -> DataFrame:
    """Compute distinct ``rooms_occupied``, ``guests`` and ``deposits_held`` per property and occupied night.

    Each stay produces a check-in and a checkout delta, regardless of length. Running sums of the deltas give
    occupancy per room and then per property; only the property totals are exploded into one row per night.
    """
    stays = lookup(
        booking, room.select(*ROOM.key, "deposit"), ROOM.key, "inner"
    ).withColumns(stay_range())
    deltas_expr = "stack(2, lo, 1, guests, deposit, hi, -1, -guests, -deposit) AS (day, stays, guests, deposits_held)"
    measures = ("rooms_occupied", "guests", "deposits_held")
    window = Window.partitionBy("property_id").orderBy("day")
    return (
        stays.selectExpr(*ROOM.key, deltas_expr)
        .groupBy(*ROOM.key, "day")
        .agg(
            *(F.sum(name).alias(name) for name in ("stays", "guests", "deposits_held"))
        )
        .withColumn(
            "held", F.sum("stays").over(Window.partitionBy(*ROOM.key).orderBy("day"))
        )
        .withColumn("rooms_occupied", F.expr("int(held > 0) - int(held - stays > 0)"))
        .groupBy("property_id", "day")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns(
            {
                "until": F.lead("day").over(window),
                **{name: F.sum(name).over(window) for name in measures},
            }
        )
        .where("rooms_occupied > 0")
        .withColumn("day", F.expr("explode(sequence(day, until - 1))"))
        .select("property_id", F.date_from_unix_date("day").alias("night"), *measures)
    )


def nightly_occupancy(booking: DataFrame, room: DataFrame) -> DataFrame:
    """Extend ``compute_nightly_occupancy`` with ``occupancy``, the fraction of the property's rooms in use."""
    with_room_counts = compute_nightly_occupancy(booking, room).join(
        count_rooms(room), "property_id"
    )
    return with_room_counts.withColumn(
        "occupancy", F.expr("rooms_occupied / rooms")
    ).drop("rooms")


def room_availability(booking: DataFrame, room: DataFrame, period: Period) -> DataFrame:
    """Return each room's bookable date ranges within the period. A stay needs at least two free days."""
    first_day, last_day = ((day - _EPOCH).days for day in period)
    available = free_ranges(
        room.select(*ROOM.key), booking.withColumns(stay_range()), first_day, last_day
    )
    return available.where("free_lo < free_hi").selectExpr(
        *ROOM.key,
        "date_from_unix_date(free_lo) AS free_from",
        "date_from_unix_date(free_hi) AS free_to",
        "free_hi - free_lo AS max_nights",
    )


def client_peak_rooms(booking: DataFrame) -> DataFrame:
    """For clients with concurrent bookings, return the peak booking count and the first night it occurs."""
    deltas = booking.selectExpr(
        "client_id", "stack(2, start_date, 1, end_date, -1) AS (night, step)"
    )
    active_bookings = F.sum("step").over(
        Window.partitionBy("client_id").orderBy("night")
    )
    return (
        deltas.groupBy("client_id", "night")
        .agg(F.sum("step").alias("step"))
        .withColumn("held", active_bookings)
        .where("held >= 2")
        .groupBy("client_id")
        .agg(
            F.max("held").alias("peak_bookings"),
            F.expr("min_by(night, struct(-held, night)) AS peak_night"),
        )
    )


def uncleaned_turnovers(booking: DataFrame, cleaning_shift: DataFrame) -> DataFrame:
    """Return arrivals whose room has not been cleaned on or after the day of its last checkout."""
    stay_events_expr = "stack(2, start_date, true, NULL, end_date, false, end_date) AS (day, arrival, checkout)"
    cleanings = cleaning_shift.selectExpr(
        *ROOM.key, "shift_date AS day", "shift_date AS cleaned"
    )
    events = union_all([booking.selectExpr(*ROOM.key, stay_events_expr), cleanings])
    window = Window.partitionBy(*ROOM.key).orderBy("day")
    uncleaned_rooms = (
        events.groupBy(*ROOM.key, "day")
        .agg(*(F.max(name).alias(name) for name in ("arrival", "checkout", "cleaned")))
        .withColumns(
            {
                f"last_{name}": F.max(name).over(window)
                for name in ("checkout", "cleaned")
            }
        )
        .where(
            "arrival AND last_checkout IS NOT NULL AND (last_cleaned IS NULL OR last_cleaned < last_checkout)"
        )
        .selectExpr(*ROOM.key, "day AS start_date", "last_checkout", "last_cleaned")
    )
    arrivals = booking.select(*BOOKING.key, "room_no", "start_date")
    return lookup(arrivals, uncleaned_rooms, [*ROOM.key, "start_date"], "inner")
