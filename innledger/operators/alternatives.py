"""Suggest alternative rooms or dates for bookings that overlap an earlier booking.

Inputs must be valid rows with unique keys. Suggestions do not block each other. They are computed once
per distinct request and then joined back, so any number of requests for one room costs a single join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup
from innledger.distributed.ranges import find_overlapping_earlier
from innledger.functions.dates import stay_range
from innledger.schema import BOOKING, ROOM
from innledger.sources.scratch import materialize

# Room sets are stored as bitmaps of bigint words, with the sign bit unused.
_WORD_BITS = 63
_DAYS = "explode(sequence(lo, hi)) AS day"


def suggest_other_room(booking: DataFrame, room: DataFrame) -> DataFrame:
    """For each conflicting booking, find the cheapest available room with enough beds at the same property.

    Each room's price rank is its position in a bitmap, so a stay is checked against 63 rooms at a time
    and the cheapest available room is the lowest set bit.
    """
    stays = _materialize_stay_ranges(booking)
    conflicts = materialize(find_overlapping_earlier(stays, ROOM.key))
    price_window = Window.partitionBy("property_id").orderBy("nightly_rate", "room_no")
    ranked_rooms = room.withColumn(
        "rank", F.row_number().over(price_window) - 1
    ).selectExpr(
        "*",
        f"rank DIV {_WORD_BITS} AS word",
        f"shiftleft(1L, rank % {_WORD_BITS}) AS bit",
    )

    range_key = ["property_id", "lo", "hi"]
    capacity_key = ["property_id", "guests"]
    requests = conflicts.select(*range_key, "guests").distinct()
    cheapest = (
        lookup(
            requests,
            _build_capacity_bitmaps(requests, ranked_rooms),
            capacity_key,
            "inner",
        )
        .join(
            _build_occupancy_bitmaps(requests, stays, ranked_rooms),
            [*range_key, "word"],
            "left",
        )
        .withColumn("free", F.expr("large_enough & ~coalesce(busy, 0L)"))
        .where("free != 0")
        .groupBy(*range_key, "guests")
        .agg(
            F.expr(
                f"int(min(word * {_WORD_BITS} + bit_count((free & -free) - 1))) AS rank"
            )
        )
    )
    room_rates = ranked_rooms.selectExpr(
        "property_id", "rank", "room_no AS other_room_no", "nightly_rate AS other_rate"
    )
    suggested = lookup(
        conflicts,
        lookup(cheapest, room_rates, ["property_id", "rank"], "inner"),
        [*range_key, "guests"],
    )
    return suggested.select(*BOOKING.key, "other_room_no", "other_rate")


def suggest_other_dates(booking: DataFrame) -> DataFrame:
    """For each conflicting booking, find the next start date when its room is available for the same stay length.

    A booking does not conflict with itself, so the new stay may start on its final days if no other booking has them.
    """
    stays = _materialize_stay_ranges(booking)
    conflicts = materialize(find_overlapping_earlier(stays, ROOM.key))
    requests = conflicts.select(*ROOM.key, "lo", "hi").distinct()
    start = "IF(gap.opens = hi + 1, greatest(gap.held_alone_from, lo + 1), gap.opens)"
    fits_in_gap = (
        f"gap.opens > hi AND (gap.closes IS NULL OR {start} + hi - lo < gap.closes)"
    )
    earliest = (
        f"array_min(transform(gaps, gap -> IF({fits_in_gap}, {start}, NULL))) AS new_lo"
    )
    starts = lookup(requests, _find_vacancy_gaps(stays), ROOM.key, "inner").selectExpr(
        *requests.columns, earliest
    )
    return lookup(conflicts, starts, requests.columns, "inner").selectExpr(
        *BOOKING.key,
        "date_from_unix_date(new_lo) AS new_start",
        "date_from_unix_date(new_lo + hi - lo) AS new_end",
    )


def _materialize_stay_ranges(booking: DataFrame) -> DataFrame:
    return materialize(
        booking.withColumns(stay_range()).select(
            *BOOKING.key, "seq", "room_no", "guests", "lo", "hi"
        )
    )


def _build_capacity_bitmaps(requests: DataFrame, ranked_rooms: DataFrame) -> DataFrame:
    """Build a bitmap of the rooms with enough beds, per property, party size and bitmap word."""
    size_bitmaps = ranked_rooms.groupBy("property_id", "word", "beds").agg(
        F.bit_or("bit").alias("bits")
    )
    party_sizes = requests.select("property_id", "guests").distinct()
    eligible = party_sizes.join(size_bitmaps, "property_id").where("beds >= guests")
    return eligible.groupBy("property_id", "guests", "word").agg(
        F.bit_or("bits").alias("large_enough")
    )


def _build_occupancy_bitmaps(
    requests: DataFrame, stays: DataFrame, ranked_rooms: DataFrame
) -> DataFrame:
    """Build a bitmap of the rooms occupied on any requested day, per property, date range and bitmap word."""
    occupied = lookup(
        stays, ranked_rooms.select(*ROOM.key, "word", "bit"), ROOM.key, "inner"
    )
    daily = (
        occupied.selectExpr("*", _DAYS)
        .groupBy("property_id", "day", "word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    requested_days = (
        requests.select("property_id", "lo", "hi").distinct().selectExpr("*", _DAYS)
    )
    joined = lookup(requested_days, daily, ["property_id", "day"], "inner")
    return joined.groupBy("property_id", "lo", "hi", "word").agg(
        F.bit_or("bits").alias("busy")
    )


def _find_vacancy_gaps(stays: DataFrame) -> DataFrame:
    """Return each room's vacancy ``gaps`` after its first booking, at most one per three calendar days.

    ``opens`` is a gap's first vacant day and ``closes`` is the next occupied day, if any. From
    ``held_alone_from`` until the gap opens, at most one booking occupies the room.
    """
    day_window = Window.partitionBy(*ROOM.key).orderBy("day")
    gap = "named_struct('opens', day, 'closes', day_after, 'held_alone_from', IF(step = -1, day_before, day))"
    return (
        stays.selectExpr(*ROOM.key, "stack(2, lo, 1, hi + 1, -1) AS (day, step)")
        .groupBy(*ROOM.key, "day")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
        .withColumns(
            {
                "holders": F.sum("step").over(day_window),
                "day_before": F.lag("day").over(day_window),
                "day_after": F.lead("day").over(day_window),
            }
        )
        .where("holders = 0")
        .groupBy(*ROOM.key)
        .agg(F.collect_list(F.expr(gap)).alias("gaps"))
    )
