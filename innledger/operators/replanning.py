"""Place rejected booking requests by reassigning stays between rooms of the same property."""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.first_come import AdmissionConstraints, admit_first_come
from innledger.distributed.groups import lookup, union_all
from innledger.distributed.running import number_rows
from innledger.distributed.scan import scan_groups
from innledger.distributed.sieve import bloom_prefilter, bloom_split
from innledger.distributed.timeline import DisjointIntervals
from innledger.functions.dates import stay_range
from innledger.schema import BOOKING, ROOM
from innledger.sources.scratch import (
    materialize,
    materialize_all,
    release,
    replace_materialized,
)

_OWN_ROOM = AdmissionConstraints(ROOM.key, lane="room_no")
_PERIOD = ["property_id", "period"]
_WISH = ["property_id", "guests", "lo", "hi"]
_STAY = ["seq", *_WISH, "place", "room_no", "asked"]
_GAP = ["property_id", "beds", "gap_lo", "gap_hi"]
_FITS = "guests <= beds AND gap_lo <= lo AND hi <= gap_hi"
_ROOM, _PINNED, _MOVABLE, _WAITING = range(4)
_NEVER = 2**30
# Extra candidate rooms per request group and pass, in case competing groups take some. Later passes try the rest.
_SPARE_OFFERS = 3


def replan_rooms(booking: DataFrame, room: DataFrame, span_days: int = 16) -> DataFrame:
    """Return every booking with its ``new_room_no`` and a ``status``: kept, moved, fitted or unplaced.

    The initial plan assigns requested rooms first come, first served, subject to bed capacity. Accepted
    bookings always keep a room for the same dates and move only to accommodate another request. Rejected
    requests are retried shortest first, in the smallest free room with enough beds or else the room needing
    the fewest reassignments. This is a greedy heuristic; finding the optimum is NP-hard when room sizes differ.

    Requests and displaced stays can use any room of their property, however large the property is, so the
    work is partitioned by time. Periods of ``2 * span_days`` are planned in parallel, then replanned with
    a half-period offset. Joins over the full date range find the remaining placements. A request is left
    unplaced only if every room with enough beds has a conflicting stay that cannot move to a free room.
    """
    stays = booking.withColumns(stay_range()).select(
        "seq", *BOOKING.key, "room_no", "guests", "lo", "hi"
    )
    stays = materialize(lookup(stays, room.select(*ROOM.key, "beds"), ROOM.key))
    accepted = materialize(
        admit_first_come(stays.where("guests <= beds"), _OWN_ROOM, carry=["guests"])
    )
    rejected = stays.select("seq", *_WISH).join(accepted, "seq", "left_anti")

    # Group identical requests. Each group is filled in arrival order, with ``place`` as the position in the group.
    queue = materialize(number_rows(materialize(rejected), _WISH, ["seq"], "place"))
    request_groups = materialize(
        queue.groupBy(*_WISH).agg(F.max("place").alias("copies"))
    )
    placed = accepted.selectExpr(
        "*", "bigint(NULL) AS place", "room_no AS asked"
    ).select(*_STAY)
    for offset in (0, span_days):
        start_period, end_period = (
            F.floor((F.col(bound) + offset) / (2 * span_days)) for bound in ("lo", "hi")
        )
        occupancy = placed.withColumn(
            "kind", F.when(start_period == end_period, _MOVABLE).otherwise(_PINNED)
        )
        occupancy = occupancy.withColumn(
            "period", F.explode(F.sequence(start_period, end_period))
        )
        period_requests = (
            _still_open(request_groups, placed)
            .where(start_period == end_period)
            .withColumn("period", start_period)
        )
        placed = _apply_plan_changes(
            placed, _plan_periods(room, occupancy, period_requests)
        )
    long_requests = (
        _still_open(request_groups, placed)
        .where(f"hi - lo > {span_days}")
        .selectExpr("*", "0L AS period")
    )
    placed = _apply_plan_changes(
        placed,
        _plan_periods(
            room, _merge_occupied_intervals(placed, span_days), long_requests
        ),
    )
    placed = _reassign_across_periods(room, placed, request_groups, span_days)

    assignments = placed.where("place IS NOT NULL").selectExpr(
        *_WISH, "place", "room_no AS new_room_no"
    )
    request_outcomes = queue.join(assignments, [*_WISH, "place"], "left").selectExpr(
        "seq", "new_room_no", "IF(new_room_no IS NULL, 'unplaced', 'fitted') AS status"
    )
    moved = placed.where("room_no != asked").selectExpr(
        "seq", "room_no AS new_room_no", "'moved' AS status"
    )
    changes = materialize(request_outcomes.unionByName(moved))
    maybe_changed, unchanged = bloom_split(stays, changes.select("seq"))
    date_exprs = (
        "date_from_unix_date(lo) AS start_date",
        "date_from_unix_date(hi) AS end_date",
    )
    outcome_exprs = (
        "IF(status IS NULL, room_no, new_room_no) AS new_room_no",
        "nvl(status, 'kept') AS status",
    )
    plan = union_all([lookup(maybe_changed, changes, ["seq"]), unchanged])
    return plan.selectExpr(
        *BOOKING.key, *date_exprs, "guests", "room_no", *outcome_exprs
    )


def _still_open(wishes: DataFrame, placed: DataFrame) -> DataFrame:
    """Return the request groups in ``wishes`` that have unplaced requests, each with its highest assigned ``place``."""
    assigned_counts = (
        placed.where("place IS NOT NULL")
        .groupBy(*_WISH)
        .agg(F.max("place").alias("place"))
    )
    return (
        wishes.drop("place")
        .join(assigned_counts, _WISH, "left")
        .fillna(0, ["place"])
        .where("place < copies")
    )


def _merge_occupied_intervals(placed: DataFrame, span_days: int) -> DataFrame:
    """Merge each room's stays across gaps of up to ``span_days``, since longer requests cannot use those gaps."""
    over_clause = "OVER (PARTITION BY property_id, room_no ORDER BY lo)"
    flagged = placed.selectExpr(
        "*", f"lo - lag(hi) {over_clause} > {span_days} AS opens"
    )
    intervals = flagged.selectExpr(
        "*", f"count_if(opens) {over_clause} AS stretch"
    ).groupBy(*ROOM.key, "stretch")
    intervals = intervals.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop(
        "stretch"
    )
    return intervals.selectExpr(
        "*", "0L AS period", f"{_PINNED} AS kind", "bigint(NULL) AS seq"
    )


def _plan_periods(
    room: DataFrame, occupancy: DataFrame, wishes: DataFrame
) -> DataFrame:
    """Plan each period independently and return the newly placed or moved stays."""
    wishes = materialize(
        wishes.selectExpr("*", f"{_WAITING} AS kind", "hi - lo AS rank")
    )
    periods = wishes.select(*_PERIOD)
    rooms = lookup(room, periods.distinct(), ["property_id"], "inner")
    rooms = rooms.selectExpr(
        *_PERIOD,
        f"{_ROOM} AS kind",
        "room_no",
        "beds",
        "int(nightly_rate * 100) AS rank",
    )
    rows = union_all(
        [
            rooms,
            bloom_prefilter(occupancy, periods).selectExpr(
                "*", "room_no AS old_room_no"
            ),
            wishes,
        ]
    )
    changed = materialize(
        scan_groups(
            rows,
            _PERIOD,
            ["kind", "beds", "rank", "lo", "guests", "room_no"],
            _plan_period,
        )
    )
    release(wishes)
    return changed


def _plan_period(rows: Iterator) -> Iterator:
    grid = _OccupancyGrid()
    for request_group in grid.furnish(rows):
        position = request_group.place + 1
        while position <= request_group.copies and grid.fit(
            request_group._replace(place=position)
        ):
            position += 1
    yield from grid.changes()


def _apply_plan_changes(placed: DataFrame, changed: DataFrame) -> DataFrame:
    """Upsert ``changed`` stays into the materialized plan, vacating their ``old_room_no``. Releases both inputs."""
    vacated = changed.selectExpr("property_id", "old_room_no AS room_no", "lo").dropna()
    maybe_moved, unaffected = bloom_split(placed, vacated)
    unmoved = lookup(maybe_moved, vacated, vacated.columns, "left_anti")
    placed = replace_materialized(
        placed, union_all([unaffected, unmoved, changed]).select(*_STAY)
    )
    release(changed)
    return placed


def _reassign_across_periods(
    room: DataFrame, placed: DataFrame, wishes: DataFrame, span_days: int
) -> DataFrame:
    """Place pending requests iteratively until no room can be cleared for any of them.

    Each pass places at least one request per property with a candidate room. Properties without one
    are finished, and later passes skip their stays.
    """
    room, finished_plans = materialize(room), []
    while True:
        pending, free = materialize_all(
            {"waiting": _still_open(wishes, placed), "free": _find_gaps(room, placed)}
        ).values()
        clearable_gaps = materialize(
            _find_clearable_gaps(room, placed, free, span_days)
        )
        candidates = materialize(
            lookup(
                _match_stays_to_gaps(pending, clearable_gaps, span_days),
                clearable_gaps,
                _GAP,
                "inner",
            )
        )
        release(wishes, clearable_gaps)
        if candidates.isEmpty():
            release(pending, free, candidates)
            return union_all([*finished_plans, placed])

        active_properties = materialize(candidates.select("property_id").distinct())
        tables = {"room": room, "placed": placed, "wishes": pending, "free": free}
        subsets = {
            name: df.join(active_properties, "property_id", "left_semi")
            for name, df in tables.items()
        }
        subsets = materialize_all(
            {
                "finished": placed.join(active_properties, "property_id", "left_anti"),
                **subsets,
            }
        )
        release(room, placed, pending, free, active_properties)
        finished_plans.append(subsets.pop("finished"))
        room, placed, wishes, free = subsets.values()
        placed = _apply_plan_changes(
            placed,
            _apply_candidates(
                _rank_candidate_rooms(wishes, placed, candidates),
                placed,
                free,
                span_days,
            ),
        )
        release(free, candidates)


def _apply_candidates(
    candidates: DataFrame, placed: DataFrame, free: DataFrame, span_days: int
) -> DataFrame:
    """Apply mutually compatible ``candidates`` and return the newly placed or moved stays."""
    candidates = materialize(candidates)
    requested_intervals = candidates.selectExpr(
        *ROOM.key, "lo AS wish_lo", "hi AS wish_hi"
    )
    prefiltered = bloom_prefilter(placed, candidates.select(*ROOM.key))
    conflicts = materialize(
        lookup(
            prefiltered,
            requested_intervals,
            ROOM.key,
            "left_semi",
            F.expr("lo <= wish_hi AND wish_lo <= hi"),
        )
    )
    alternative_rooms = lookup(
        _match_stays_to_gaps(conflicts, free, span_days), free, _GAP, "inner"
    ).groupBy(*_WISH)
    alternative_rooms = alternative_rooms.agg(
        F.expr(
            "sort_array(collect_list(struct(beds, nightly_rate, room_no))).room_no AS homes"
        )
    )
    movable = lookup(conflicts, alternative_rooms, _WISH).selectExpr(
        "*", f"{_MOVABLE} AS kind", "room_no AS old_room_no"
    )
    rows = union_all(
        [movable, candidates.selectExpr("*", f"{_WAITING} AS kind", "hi - lo AS rank")]
    )
    changed = materialize(
        scan_groups(
            rows,
            ["property_id"],
            ["kind", "rank", "lo", "guests", "choice"],
            _resolve_candidates,
        )
    )
    release(candidates, conflicts)
    return changed


def _find_gaps(room: DataFrame, stays: DataFrame) -> DataFrame:
    """Return each room's intervals ``[gap_lo, gap_hi]`` that are not occupied by ``stays``."""
    sentinels = room.selectExpr(
        *ROOM.key, f"{-_NEVER} AS lo", f"{-_NEVER} AS hi", "beds", "nightly_rate"
    )
    window_spec = "PARTITION BY property_id, room_no ORDER BY lo"
    attribute_exprs = (
        f"first({name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
        for name in sentinels.columns[-2:]
    )
    bound_exprs = (
        "hi + 1 AS gap_lo",
        f"lead(lo - 1, 1, {_NEVER}) OVER ({window_spec}) AS gap_hi",
    )
    gaps = union_all([sentinels, stays.select(*ROOM.key, "lo", "hi")]).selectExpr(
        *ROOM.key, *bound_exprs, *attribute_exprs
    )
    return gaps.where("gap_lo <= gap_hi")


def _find_clearable_gaps(
    room: DataFrame, placed: DataFrame, free: DataFrame, span_days: int
) -> DataFrame:
    """Return the gaps between stays that cannot be moved into any ``free`` gap."""
    # A gap contained in another with the same bed count is redundant: any stay that fits it also fits the outer gap.
    preceding_window = "PARTITION BY property_id, beds ORDER BY gap_lo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    longest_gaps = free.groupBy("property_id", "beds", "gap_lo").agg(
        F.max("gap_hi").alias("gap_hi")
    )
    maximal_gaps = longest_gaps.selectExpr(
        "*", f"gap_hi <= max(gap_hi) OVER ({preceding_window}) AS inside"
    ).where("inside IS NOT TRUE")
    stays, gaps = _bucket_by_period(placed, maximal_gaps.select(*_GAP), span_days)
    return _find_gaps(room, lookup(stays, gaps, _PERIOD, "left_anti", F.expr(_FITS)))


def _match_stays_to_gaps(
    stays: DataFrame, gaps: DataFrame, span_days: int
) -> DataFrame:
    """Join stays to the gaps they fit, deduplicating both so the date range bounds the join size, not the room count."""
    stays, gaps = _bucket_by_period(
        stays.select(*_WISH).distinct(), gaps.select(*_GAP).distinct(), span_days
    )
    return lookup(stays, gaps, _PERIOD, "inner", F.expr(_FITS)).drop("period")


def _bucket_by_period(
    stays: DataFrame, gaps: DataFrame, span_days: int
) -> tuple[DataFrame, DataFrame]:
    """Bucket stays by start ``period`` and replicate each gap across the non-empty buckets it overlaps."""
    stays = stays.withColumn("period", F.floor(F.col("lo") / span_days))
    overlaps_period = F.expr(
        f"period BETWEEN floor(gap_lo / {span_days}) AND floor(gap_hi / {span_days})"
    )
    return stays, lookup(
        gaps,
        stays.select(*_PERIOD).distinct(),
        ["property_id"],
        "inner",
        overlaps_period,
    )


def _rank_candidate_rooms(
    wishes: DataFrame, placed: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the top ``candidates`` for each request group, ranked in ``choice`` by fewest conflicting stays."""
    occupancy = bloom_prefilter(placed, candidates.select(*ROOM.key)).selectExpr(
        *ROOM.key, "lo AS other_lo", "hi AS other_hi"
    )
    with_conflicts = lookup(
        candidates,
        occupancy,
        ROOM.key,
        "left",
        F.expr("lo <= other_hi AND other_lo <= hi"),
    )
    conflict_counts = with_conflicts.groupBy(
        *_WISH, "beds", "nightly_rate", "room_no"
    ).agg(F.count("other_lo").alias("moves"))
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_WISH)} ORDER BY moves, beds, nightly_rate, room_no)"
    ranked = lookup(
        conflict_counts.selectExpr(*_WISH, "room_no", f"{rank_expr} AS choice"),
        wishes,
        _WISH,
        "inner",
    )
    return ranked.where(f"choice <= copies - place + {_SPARE_OFFERS}")


def _resolve_candidates(rows: Iterator) -> Iterator:
    """Accept a property's candidates in order unless they conflict with earlier ones. Yields placed or moved stays."""
    existing = defaultdict(DisjointIntervals)
    reserved = defaultdict(DisjointIntervals)
    assigned_counts = {}

    def find_first_free_room(stay, rooms) -> int | None:
        return next(
            (
                int(room_no)
                for room_no in rooms
                if not reserved[room_no].meeting(stay.lo, stay.hi)
            ),
            None,
        )

    for row in rows:
        if row.kind == _MOVABLE:
            existing[row.room_no].hold(row.lo, row.hi, row)
            continue
        position = assigned_counts.get((row.guests, row.lo, row.hi), row.place) + 1
        if position > row.copies or reserved[row.room_no].meeting(row.lo, row.hi):
            continue
        conflicts = existing[row.room_no].meeting(row.lo, row.hi)
        moved = [
            conflict._replace(
                room_no=find_first_free_room(conflict, conflict.homes), homes=None
            )
            for conflict in conflicts
        ]
        if any(conflict.room_no is None for conflict in moved):
            continue
        assigned_counts[row.guests, row.lo, row.hi] = position
        for conflict in conflicts:
            existing[row.room_no].release(conflict.lo)
        for stay in (*moved, row._replace(place=position)):
            reserved[stay.room_no].hold(stay.lo, stay.hi, stay)
            yield stay


class _OccupancyGrid:
    """Room occupancy for one property and period. Room sets are bitmasks, with the smallest room in the lowest bit."""

    def __init__(self):
        self._timelines: dict[int, DisjointIntervals] = defaultdict(DisjointIntervals)
        self._rooms: list[tuple[int, int]] = []
        self._bits: dict[int, int] = {}
        self._sleeping: dict[int, int] = {}
        self._busy: dict[int, int] = defaultdict(int)

    def furnish(self, rows: Iterator) -> Iterator:
        """Load the rooms and placed stays from ``rows`` and yield the pending request groups."""
        for row in rows:
            if row.kind == _ROOM:
                self._bits[row.room_no] = 1 << len(self._rooms)
                self._rooms.append((row.room_no, row.beds))
            elif not self._rooms:
                return
            elif row.kind != _WAITING:
                self._put(row, row.room_no)
            else:
                yield row

    def changes(self) -> Iterator:
        """Yield the stays whose assigned room differs from their input room."""
        for room_no, timeline in self._timelines.items():
            yield from (
                stay._replace(room_no=room_no)
                for stay in timeline.owners
                if stay.room_no != room_no
            )

    def room_for(self, stay) -> int | None:
        """Find a free room for ``stay``, or else the room with the fewest conflicting stays that can all be moved."""
        if (room_no := self._free_room(stay)) is not None:
            return room_no
        eligible_rooms = (
            room_no for room_no, beds in self._rooms if beds >= stay.guests
        )
        conflicts_by_room = {
            room_no: self._timelines[room_no].meeting(stay.lo, stay.hi)
            for room_no in eligible_rooms
        }
        for room_no, conflicts in sorted(
            conflicts_by_room.items(), key=lambda item: len(item[1])
        ):
            # Stays in the same room never overlap, so they cannot conflict with each other after reassignment.
            if all(
                conflict.kind != _PINNED and self._free_room(conflict) is not None
                for conflict in conflicts
            ):
                return room_no
        return None

    def fit(self, stay) -> bool:
        """Assign a room to ``stay``, moving conflicting stays if needed. Returns True on success."""
        if (room_no := self.room_for(stay)) is None:
            return False
        for conflict in self._timelines[room_no].meeting(stay.lo, stay.hi):
            self._put(conflict, self._free_room(conflict))
            self._timelines[room_no].release(conflict.lo)
            self._toggle(conflict, room_no)
        self._put(stay, room_no)
        return True

    def _put(self, stay, room_no: int) -> None:
        self._timelines[room_no].hold(stay.lo, stay.hi, stay)
        self._toggle(stay, room_no)

    def _free_room(self, stay) -> int | None:
        if stay.guests not in self._sleeping:
            self._sleeping[stay.guests] = sum(
                self._bits[room_no]
                for room_no, beds in self._rooms
                if beds >= stay.guests
            )
        free_mask = self._sleeping[stay.guests]
        for day in range(stay.lo, stay.hi + 1):
            free_mask &= ~self._busy[day]
            if not free_mask:
                return None
        return self._rooms[(free_mask & -free_mask).bit_length() - 1][0]

    def _toggle(self, stay, room_no: int) -> None:
        occupied_masks = self._busy
        room_bit = self._bits[room_no]
        for day in range(stay.lo, stay.hi + 1):
            occupied_masks[day] ^= room_bit
