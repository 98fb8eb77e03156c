"""First-come, first-served admission: admit each request unless it conflicts with earlier *admitted* ones.

This cannot be expressed as a join, because a rejected request blocks nothing: if B overlaps both A and C,
then A and C are admitted. Requests only compete within a scope, such as a property, so scopes are
processed in parallel, each in ``seq`` order. A scope that is too large for one task is first reduced
by distributed passes based on the parallel greedy algorithm of Blelloch, Fineman and Shun (2012).
The result is exact either way.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import (
    first_n_per_key,
    first_per_key,
    has_oversized_group,
    lookup,
    split_oversized_groups,
    get_max_task_rows,
    union_all,
)
from innledger.distributed.ranges import DAYS_PER_WEEK, exclude_overlapping
from innledger.distributed.running import number_rows
from innledger.distributed.scan import scan_groups
from innledger.distributed.sieve import bloom_prefilter
from innledger.distributed.timeline import DisjointIntervals
from innledger.sources.scratch import materialize, replace_materialized


@dataclass(frozen=True)
class AdmissionConstraints:
    """Quota and overlap constraints on requests with the same ``scope``. All columns must be non-null.

    ``quotas`` maps a column to the maximum number of admitted requests per value. If ``lane`` names a
    resource column, admitted requests for the same resource must have non-overlapping ``[lo, hi]`` ranges,
    and ``bucket`` should be close to the typical range length. With ``ends_only``, an admitted request
    reserves only its two endpoints, so a later range may be nested strictly inside it.
    """

    scope: tuple[str, ...]
    quotas: Mapping[str, int] = field(default_factory=dict)
    lane: str | None = None
    bucket: int = DAYS_PER_WEEK
    ends_only: bool = False

    def held_parts(self, lo, hi) -> tuple[tuple, ...]:
        """Return the ranges reserved by an admitted request for ``[lo, hi]``."""
        return ((lo, lo), (hi, hi)) if self.ends_only else ((lo, hi),)

    @property
    def lane_key(self) -> list[str]:
        return list(dict.fromkeys([*self.scope, self.lane]))

    @property
    def columns(self) -> list[str]:
        return [
            *([*self.lane_key, "lo", "hi"] if self.lane else self.scope),
            *self.quotas,
        ]


class ResourceAllocator:
    """Task-local state that tracks quota usage and reserved ranges for one scope."""

    def __init__(self, contest: AdmissionConstraints):
        self._quotas = [
            (name, _remaining_quota_column(name), quota, defaultdict(int))
            for name, quota in contest.quotas.items()
        ]
        self._lane = contest.lane
        self._held_parts = contest.held_parts
        self._timelines = defaultdict(DisjointIntervals)

    def grant(self, request) -> bool:
        """Admit the request if it satisfies all constraints, and return whether it was admitted.

        Remaining quotas recorded on the request by earlier passes override the configured quotas.
        """
        for name, remaining_col, quota, usage in self._quotas:
            if usage[getattr(request, name)] >= getattr(request, remaining_col, quota):
                return False
        if self._lane:
            timeline = self._timelines[getattr(request, self._lane)]
            if timeline.meeting(request.lo, request.hi):
                return False
            for lo, hi in self._held_parts(request.lo, request.hi):
                timeline.hold(lo, hi, request)
        for name, _, _, usage in self._quotas:
            usage[getattr(request, name)] += 1
        return True


def has_competing_requests(
    contest: AdmissionConstraints, *extra_partition_cols: str
) -> Column:
    """Flag requests that compete with another in their scope. Unflagged requests are admitted in any order.

    The windows process a scope at a time, so use this only when each scope fits in a single task.
    """

    def build_partition_clause(name: str) -> str:
        return "PARTITION BY " + ", ".join(
            dict.fromkeys([*contest.scope, *extra_partition_cols, name])
        )

    conditions = [
        f"count(*) OVER ({build_partition_clause(name)}) > {quota}"
        for name, quota in contest.quotas.items()
    ]
    if contest.lane:
        window = f"{build_partition_clause(contest.lane)} ORDER BY lo"
        conditions.append(
            f"lo <= max(hi) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        conditions.append(f"hi >= lead(lo) OVER ({window})")
    return F.expr(f"({' OR '.join(conditions)}) IS TRUE")


def admit_first_come(
    requests: DataFrame,
    contest: AdmissionConstraints,
    existing_df: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the admitted requests with ``seq``, the constraint columns and the pass-through ``carry`` columns.

    ``existing_df`` contains rows admitted before any of the requests. ``requests`` is read more than
    once, so it should be materialized.
    """
    columns = list(dict.fromkeys(["seq", *contest.columns, *carry]))
    pending = requests.selectExpr(
        *columns,
        *(
            f"{quota}L AS {_remaining_quota_column(name)}"
            for name, quota in contest.quotas.items()
        ),
    )
    if existing_df is not None:
        pending = materialize(_prune_pending_requests(pending, existing_df, contest))
    if not contest.quotas:
        # Without quotas, resources are independent, so one pass over each resource's distinct ranges is enough.
        ranges_df = first_per_key(pending, contest.columns)
        return scan_groups(
            ranges_df, contest.lane_key, ["seq"], partial(_admit_in_order, contest)
        )

    admitted_dfs = []
    strategies = cycle([_admit_guaranteed_requests, _admit_earliest_requests])
    while has_oversized_group(pending, contest.scope):
        small_df, oversized_df = split_oversized_groups(pending, contest.scope)
        admitted_df, undecided_df = next(strategies)(oversized_df, contest)
        admitted_dfs += [materialize(_admit_per_scope(small_df, contest)), admitted_df]
        pending = replace_materialized(
            pending, _prune_pending_requests(undecided_df, admitted_df, contest)
        )
    return union_all([*admitted_dfs, _admit_per_scope(pending, contest)]).select(
        *columns
    )


def _remaining_quota_column(name: str) -> str:
    """Return the name of the column that stores a pending request's remaining quota for ``name``."""
    return f"left_{name}"


def _admit_per_scope(pending: DataFrame, contest: AdmissionConstraints) -> DataFrame:
    return scan_groups(
        pending, contest.scope, ["seq"], partial(_admit_in_order, contest)
    )


def _admit_in_order(contest: AdmissionConstraints, requests: Iterator) -> Iterator:
    return filter(ResourceAllocator(contest).grant, requests)


def _admit_earliest_requests(
    pending: DataFrame, contest: AdmissionConstraints
) -> tuple[DataFrame, DataFrame]:
    """Process a task-sized batch of each scope's earliest requests and return ``(admitted, unprocessed)``.

    Earlier requests never depend on later ones, so this makes progress even on a dependency chain in
    which every request depends on the previous one.
    """
    max_duplicates = 1 if contest.lane else min(contest.quotas.values())
    candidates_df = first_n_per_key(pending, contest.columns, max_duplicates).drop(
        "place"
    )
    numbered_df = materialize(
        number_rows(candidates_df, contest.scope, ["seq"], "position")
    )
    in_batch = F.col("position") <= get_max_task_rows(pending.sparkSession)
    batch_df, remaining_df = (
        numbered_df.where(condition).drop("position")
        for condition in (in_batch, ~in_batch)
    )
    return materialize(_admit_per_scope(batch_df, contest)), remaining_df


def _admit_guaranteed_requests(
    pending: DataFrame, contest: AdmissionConstraints
) -> tuple[DataFrame, DataFrame]:
    """Split requests into those admitted regardless of how earlier undecided ones resolve, and the rest."""
    per_quota_dfs = (
        first_n_per_key(pending, [*contest.scope, name], quota)
        .where(f"place <= {_remaining_quota_column(name)}")
        .select("seq")
        for name, quota in contest.quotas.items()
    )
    in_quota_df = reduce(lambda left, right: left.join(right, "seq"), per_quota_dfs)
    if contest.lane:
        # After deduplicating by range, rows per resource are bounded by the calendar, not by request volume.
        ranges_df = first_per_key(pending, [*contest.lane_key, "lo", "hi"])
        ranges_df = ranges_df.join(
            in_quota_df.withColumn("in_quota", F.lit(True)), "seq", "left"
        )
        guaranteed_df = scan_groups(
            ranges_df,
            contest.lane_key,
            ["seq"],
            partial(_find_guaranteed_in_lane, contest),
        ).drop("in_quota")
    else:
        guaranteed_df = pending.join(in_quota_df, "seq")
    guaranteed_df = materialize(guaranteed_df)
    return guaranteed_df, pending.join(guaranteed_df, "seq", "left_anti")


def _find_guaranteed_in_lane(
    contest: AdmissionConstraints, requests: Iterator
) -> Iterator:
    reserved = DisjointIntervals()
    undecided_points = set()
    for request in requests:
        if reserved.meeting(request.lo, request.hi):
            continue
        points = range(request.lo, request.hi + 1)
        if request.in_quota and (
            not undecided_points or undecided_points.isdisjoint(points)
        ):
            for lo, hi in contest.held_parts(request.lo, request.hi):
                reserved.hold(lo, hi, request)
            yield request
        else:
            undecided_points.update(points)


def _prune_pending_requests(
    pending: DataFrame, admitted_df: DataFrame, contest: AdmissionConstraints
) -> DataFrame:
    """Drop pending requests blocked by ``admitted_df`` and decrement the remaining quotas of the rest."""
    eligible_df = pending
    if contest.lane:
        bounds = contest.held_parts("lo", "hi")
        reserved_df = union_all(
            admitted_df.selectExpr(*contest.lane_key, f"{lo} AS lo", f"{hi} AS hi")
            for lo, hi in bounds
        )
        eligible_df = exclude_overlapping(
            pending, reserved_df, contest.lane_key, contest.bucket
        )
    for name in contest.quotas:
        join_keys = [*contest.scope, name]
        eligible_df = (
            lookup(
                eligible_df,
                bloom_prefilter(admitted_df, pending.select(*join_keys))
                .groupBy(*join_keys)
                .count(),
                join_keys,
            )
            .withColumn(
                _remaining_quota_column(name),
                F.expr(f"{_remaining_quota_column(name)} - coalesce(count, 0)"),
            )
            .where(f"{_remaining_quota_column(name)} > 0")
            .drop("count")
        )
    return eligible_df
