"""Apply date and room changes to stored bookings without double-booking a room."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.components import connected_components
from innledger.distributed.groups import has_oversized_group, lookup, union_all
from innledger.distributed.ranges import overlap_edges, overlapping_pairs
from innledger.distributed.sieve import bloom_split
from innledger.distributed.timeline import DisjointIntervals
from innledger.distributed.waves import apply_in_order, get_max_wave_size
from innledger.functions.dates import stay_range
from innledger.operators import billing
from innledger.operators.changes import APPLIED, get_table_changes
from innledger.schema import BOOKING, ROOM
from innledger.sources.scratch import materialize

_PLACEMENT_COLUMNS = ("room_no", "lo", "hi")
_DATE_EXPRS = (
    "date_from_unix_date(lo) AS start_date",
    "date_from_unix_date(hi) AS end_date",
)
_NO_OCCUPIED_RANGES = {"held_los": None, "held_his": None}


def amend_bookings(
    booking: DataFrame, room: DataFrame, amendment: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply date and room changes in arrival order to non-overlapping bookings.

    Returns the amended bookings, totals unchanged, and each amendment with its ``outcome``
    (no_target, invalid, orphan, room_taken or applied) and the booking's room and dates right after it.
    """
    changes = get_table_changes(
        amendment, BOOKING, "set", ["start_date", "end_date", "room_no"]
    )
    candidates, passthrough = bloom_split(booking, changes.select(*BOOKING.key))
    candidates = materialize(candidates)
    stays = candidates.withColumns(stay_range()).selectExpr(
        *BOOKING.key, "seq AS stay", *_PLACEMENT_COLUMNS
    )
    changes = (
        changes.withColumns(stay_range())
        .select("seq", *BOOKING.key, *_PLACEMENT_COLUMNS)
        .distinct()
    )
    changes = lookup(changes, stays.select(*BOOKING.key, "stay"), BOOKING.key)
    changes = materialize(
        lookup(changes, room.selectExpr(*ROOM.key, "true AS room_exists"), ROOM.key)
    )
    moves = changes.where("stay IS NOT NULL").withColumn(
        "outcome", F.lit(None).cast("string")
    )

    target_stays, fixed = (
        stays.join(_get_target_stays(moves).distinct(), "stay", how)
        for how in ("left_semi", "left_anti")
    )
    target_stays, moves = _with_scope(target_stays.drop("booking_id"), moves)
    add_occupied_ranges = partial(
        _with_occupied_ranges,
        union_all(
            [fixed, passthrough.withColumns(stay_range()).select(*ROOM.key, "lo", "hi")]
        ),
    )
    target_stays, outcomes = apply_in_order(
        target_stays,
        moves,
        ["scope"],
        _get_target_stays,
        _apply_moves_in_order,
        add_occupied_ranges,
    )

    placements = union_all([target_stays, fixed]).selectExpr(
        "stay AS seq", "room_no", *_DATE_EXPRS
    )
    amended = passthrough.unionByName(
        candidates.drop("room_no", "start_date", "end_date").join(placements, "seq")
    )
    unmatched = changes.where("stay IS NULL").selectExpr(
        "seq", *BOOKING.key, "'no_target' AS outcome"
    )
    return amended, union_all(
        [
            outcomes.selectExpr(
                "seq", *BOOKING.key, "outcome", *_DATE_EXPRS, "room_no"
            ),
            unmatched,
        ]
    )


def audit_moved_stays(
    bills: DataFrame, amended: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Audit each moved booking for capacity, parking and pricing, which are not checked during a move.

    ``bills`` and the billing ``tables`` are the admitted rows before any move, and ``amended`` the bookings
    after all moves. The result has ``excess_guests`` beyond the new room's beds, ``spot_clashes`` with other
    bookings, the ``stored_total``, and the ``repriced_total`` for the new room and nights.
    """
    key = list(BOOKING.key)
    placement = F.struct("room_no", "start_date", "end_date")
    amended = materialize(amended.select(*BOOKING.columns))
    original = bills.select(
        *key, placement.alias("first_place"), F.col("total").alias("stored_total")
    )
    moved = amended.join(original, key).where(placement != F.col("first_place"))
    repriced = billing.booking_folio({**tables, "booking": moved})

    spots = billing.with_stay_dates(tables["parking"], amended).withColumns(
        stay_range()
    )
    pairs = overlapping_pairs(
        spots.select("seq", *key, "spot_no", "lo", "hi"), ["property_id", "spot_no"]
    )
    symmetric_pairs_expr = "stack(2, a.booking_id, b.booking_id, b.booking_id, a.booking_id) AS (booking_id, other)"
    conflicts = (
        pairs.selectExpr("property_id", symmetric_pairs_expr)
        .groupBy(*key)
        .agg(F.count_distinct("other").alias("others"))
    )
    return (
        lookup(repriced, tables["room"].select(*ROOM.key, "beds"), ROOM.key)
        .join(conflicts, key, "left")
        .selectExpr(
            *key,
            "greatest(int(guests) - beds, 0) AS excess_guests",
            "nvl(others, 0) AS spot_clashes",
            "stored_total",
            "total AS repriced_total",
        )
    )


def _get_target_stays(moves: DataFrame) -> DataFrame:
    return moves.select("stay")


def _get_room_date_spans(rows: DataFrame) -> DataFrame:
    """Return each room referenced by a ``stay`` or its moves, with the span covering all of their dates."""
    date_spans = rows.groupBy("stay").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    return rows.select(*ROOM.key, "stay").dropna().distinct().join(date_spans, "stay")


def _with_occupied_ranges(
    fixed: DataFrame, rows: DataFrame, resting: DataFrame
) -> DataFrame:
    """For each stay or move with a room, add the ranges in its date span that non-moving stays occupy in that room.

    This avoids sending stays that do not move in a wave to its tasks. Each list is bounded by the number of days.
    """
    occupied = union_all([fixed, resting]).selectExpr(
        *ROOM.key, "struct(lo, hi) AS held"
    )
    overlaps = lookup(
        _get_room_date_spans(rows),
        occupied,
        ROOM.key,
        "inner",
        F.expr("held.lo <= hi AND lo <= held.hi"),
    )
    ranges = overlaps.groupBy("stay", "room_no").agg(
        F.sort_array(F.collect_list("held")).alias("held")
    )
    ranges = ranges.selectExpr(
        "stay", "room_no", "held.lo AS held_los", "held.hi AS held_his"
    )
    return lookup(rows, ranges, ["stay", "room_no"])


def _with_scope(stays: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a ``scope`` partition key such that moves in different scopes are independent.

    Partition by property if every property fits in one task. Otherwise, expand each stay to cover all the
    rooms and dates its moves reference, and use the connected components of overlapping stays as scopes.
    """
    if not has_oversized_group(
        moves, ["property_id"], get_max_wave_size(moves.sparkSession)
    ):
        return stays.withColumn("scope", F.col("property_id")), moves.withColumn(
            "scope", F.col("property_id")
        )

    spans = materialize(
        _get_room_date_spans(union_all([stays, moves])).withColumnRenamed("stay", "seq")
    )
    components = connected_components(overlap_edges(spans, ROOM.key), ["property_id"])
    scopes = materialize(components.selectExpr("node AS stay", "component"))
    stays, moves = (
        materialize(
            lookup(rows, scopes, ["stay"]).selectExpr(
                *rows.columns, "coalesce(component, stay) AS scope"
            )
        )
        for rows in (stays, moves)
    )
    return stays, moves


def _apply_moves_in_order(rows: Iterator) -> Iterator:
    stays = {}
    room_intervals = defaultdict(DisjointIntervals)
    for row in rows:
        if row.seq is None:
            stays[row.stay] = row
            room_intervals[row.room_no].hold(row.lo, row.hi, row.stay)
            continue
        stay = stays[row.stay]
        proposed = stay._replace(
            **{
                name: getattr(row, name)
                for name in _PLACEMENT_COLUMNS
                if getattr(row, name) is not None
            }
        )
        if row.room_no is not None:
            proposed = proposed._replace(held_los=row.held_los, held_his=row.held_his)
        if proposed.hi <= proposed.lo:
            outcome = "invalid"
        elif row.room_no is not None and not row.room_exists:
            outcome = "orphan"
        elif _overlaps_occupied_range(proposed) or set(
            room_intervals[proposed.room_no].meeting(proposed.lo, proposed.hi)
        ) - {row.stay}:
            outcome = "room_taken"
        else:
            outcome = APPLIED
            room_intervals[stay.room_no].release(stay.lo)
            room_intervals[proposed.room_no].hold(proposed.lo, proposed.hi, row.stay)
            stay = stays[row.stay] = proposed
        yield row._replace(
            outcome=outcome,
            room_no=stay.room_no,
            lo=stay.lo,
            hi=stay.hi,
            **_NO_OCCUPIED_RANGES,
        )
    yield from (stay._replace(**_NO_OCCUPIED_RANGES) for stay in stays.values())


def _overlaps_occupied_range(stay) -> bool:
    return stay.held_los is not None and bisect_left(
        stay.held_his, stay.lo
    ) < bisect_right(stay.held_los, stay.hi)
