"""Optimize room and parking spot allocation compared with first come, first served.

Inputs are valid rows with unique keys. Rows with the same dates are pre-aggregated, so each
task's input is bounded by the number of distinct date ranges rather than the number of requests.
"""

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup
from innledger.distributed.running import OrderedGroups, running_sum
from innledger.distributed.scan import scan_groups
from innledger.distributed.timeline import DisjointIntervals
from innledger.functions.dates import stay_range
from innledger.operators.billing import with_stay_dates
from innledger.schema import ROOM
from innledger.sources.scratch import materialize

# Maximum number of consecutive spot numbers exploded from a single row.
_SPOTS_PER_BLOCK = 10_000


def repack_parking(parking: DataFrame, booking: DataFrame) -> DataFrame:
    """Assign each parking row a conflict-free ``new_spot_no``, minimizing ``spots_needed`` per property.

    A sweep line allocates blocks of spot numbers to each group of stays with the same dates, reusing
    vacated spots first, which is optimal. Each row in a group is then assigned one number.
    """
    group_key = ["property_id", "lo", "hi"]
    parking_stays = (
        with_stay_dates(parking, booking)
        .withColumns(stay_range())
        .select("seq", *group_key)
    )
    stay_groups = OrderedGroups.of(parking_stays, group_key, ["seq"])
    demand = stay_groups.rows.groupBy(*group_key).agg(F.count("*").alias("cars"))
    schema = "property_id bigint, lo int, hi int, first_car bigint, first_spot int, spots int"
    blocks = materialize(
        scan_groups(demand, ["property_id"], ["lo", "hi"], _allocate_spots, schema)
    )

    spots_needed = blocks.groupBy("property_id").agg(
        F.expr("max(first_spot + spots - 1) AS spots_needed")
    )
    spots = (
        lookup(blocks, spots_needed, ["property_id"], "inner")
        .repartition(*group_key, "first_car")
        .selectExpr("*", "explode(sequence(0, spots - 1)) AS step")
        .selectExpr(
            *group_key,
            "first_car + step AS car",
            "first_spot + step AS new_spot_no",
            "spots_needed",
        )
    )
    cars = stay_groups.with_columns(car=running_sum("1")).rows
    return cars.join(spots, [*group_key, "car"]).select(
        "seq", "property_id", "new_spot_no", "spots_needed"
    )


def best_room_yield(booking: DataFrame) -> DataFrame:
    """Compute each room's nights sold under first come, first served and the maximum its requests allow."""
    ranges = (
        booking.withColumns(stay_range())
        .groupBy(*ROOM.key, "lo", "hi")
        .agg(F.min("seq").alias("seq"))
    )
    schema = "property_id bigint, room_no smallint, first_come_nights bigint, best_nights bigint"
    return scan_groups(ranges, ROOM.key, ["seq"], _compute_room_yield, schema)


def _allocate_spots(demand: Iterator) -> Iterator[tuple]:
    free_blocks = []
    occupied_heap = []
    total_spots = 0
    for stay in demand:
        while occupied_heap and occupied_heap[0][0] < stay.lo:
            free_blocks.append(heapq.heappop(occupied_heap)[1:])
        assigned_cars = 0
        while assigned_cars < stay.cars:
            if not free_blocks:
                free_blocks.append(
                    (total_spots + 1, min(stay.cars - assigned_cars, _SPOTS_PER_BLOCK))
                )
                total_spots += free_blocks[-1][1]
            first_spot, available = free_blocks.pop()
            allocated = min(available, stay.cars - assigned_cars)
            if allocated < available:
                free_blocks.append((first_spot + allocated, available - allocated))
            heapq.heappush(occupied_heap, (stay.hi, first_spot, allocated))
            yield stay.property_id, stay.lo, stay.hi, assigned_cars + 1, first_spot, allocated
            assigned_cars += allocated


def _compute_room_yield(ranges: Iterator) -> Iterator[tuple]:
    stays, booked = list(ranges), DisjointIntervals()
    for stay in stays:
        if not booked.meeting(stay.lo, stay.hi):
            booked.hold(stay.lo, stay.hi, stay.seq)

    # Weighted interval scheduling: max_nights[n] is the optimum over the n earliest-ending stays.
    end_days, max_nights = [], [0]
    for stay in sorted(stays, key=attrgetter("hi")):
        max_nights.append(
            max(
                max_nights[-1],
                max_nights[bisect_left(end_days, stay.lo)] + stay.hi - stay.lo,
            )
        )
        end_days.append(stay.hi)
    yield stays[0].property_id, stays[0].room_no, sum(booked.his) - sum(
        booked.los
    ), max_nights[-1]
