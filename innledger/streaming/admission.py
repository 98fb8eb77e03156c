"""Streaming first-come, first-served admission. Requests must arrive in ``seq`` order across batches.

Admitted requests are kept in streaming state, keyed by block of a property's rooms or spots, or by day.
The state has no timeout, since a request can refer to any date. Among requests with identical claims,
only the first can be admitted, so duplicates are dropped before the stateful operator and get their
decision from a join. This avoids skew when one room receives many requests. Unique, admitted claims
need no decision lookup, so most requests bypass the join.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from innledger.distributed.groups import lookup, union_all
from innledger.distributed.sieve import bloom_split
from innledger.distributed.timeline import DisjointIntervals
from innledger.functions.dates import sitting_range, stay_range
from innledger.functions.rules import is_valid
from innledger.operators.billing import with_stay_dates
from innledger.policy import MAX_SHIFTS_PER_DAY
from innledger.schema import BOOKING, CLEANING_SHIFT, DINING, PARKING, RECEPTION_SHIFT
from innledger.sources.output import OutputFolder
from innledger.sources.scratch import materialize
from innledger.streaming.runner import Flow
from innledger.streaming.state import (
    PACKED_STATE_SCHEMA,
    write_state_rows,
    read_state_rows,
)

DECISIONS = "decisions"

# Each state key adds milliseconds per batch, so a key covers several resources, or several properties for one day.
_BLOCK_PLACES = 16
_BLOCK_TABLES = 256
_BLOCK_PROPERTIES = 512

# Maximum number of distinct claims a task buffers before flushing.
_GATHERED_CLAIMS = 100_000

_VERDICT = "is_held boolean, holder bigint"
_BLOCKED_OR_NOT = ("holder = seq AS admitted", "nullif(holder, seq) AS blocked_by")


@dataclass(frozen=True)
class AdmissionRule:
    """Defines how requests with the same ``state_key`` compete for the resource in their ``claim`` columns.

    ``holders`` takes ordered lists of admitted and new ``(seq, *claim)`` tuples. For each new claim it returns
    the ``seq`` of the request holding the resource: its own if admitted, or None if there is no holder.
    """

    state_key: Sequence[str]
    claim: Sequence[str]
    holders: Callable[[list[tuple], list[tuple]], list[int | None]]


def stream_admission(
    requests: DataFrame,
    rule: AdmissionRule,
    decision_exprs: Sequence[str],
    output: OutputFolder,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> Flow:
    """Append one row per request by evaluating ``decision_exprs`` over its columns and its ``holder``.

    ``enrich`` joins requests to a static table to add the remaining claim columns. Streaming joins cannot
    split skewed keys, so it runs on deduplicated requests in the stream, and on all requests once materialized.
    """
    claim_key = [*rule.state_key, *rule.claim]
    claims = requests.selectExpr("*", "seq AS last_seq")
    claims = (enrich(deduplicate_claims(claims)) if enrich else claims).select(
        "seq", "last_seq", *claim_key
    )
    column_types = dict(claims.dtypes)
    claim_results = (
        deduplicate_claims(claims)
        .groupBy(*rule.state_key)
        .applyInPandasWithState(
            partial(_evaluate_claims, rule),
            outputStructType=", ".join(
                [*(f"{name} {column_types[name]}" for name in claim_key), _VERDICT]
            ),
            stateStructType=PACKED_STATE_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        holders_df = batch_df.where("seq IS NULL").select(
            *claim_key, "is_held", "holder"
        )
        requests_df = batch_df.where("seq IS NOT NULL").select(*requests.columns)
        if enrich:
            decisions_df = lookup(enrich(requests_df), holders_df, claim_key)
        else:
            candidates_df, unmatched_df = bloom_split(
                requests_df, holders_df.select(*claim_key)
            )
            decisions_df = union_all(
                [lookup(candidates_df, holders_df, claim_key), unmatched_df]
            )
        decisions_df = decisions_df.withColumn(
            "holder", F.expr("IF(is_held IS NULL, seq, IF(is_held, holder, NULL))")
        )
        output.publish({DECISIONS: decisions_df.selectExpr(*decision_exprs)}, batch_id)

    return Flow(
        union_all([requests, claim_results]),
        output,
        write_batch,
        partial(output.appended, DECISIONS),
        "append",
    )


def room_admission(booking: DataFrame, output: OutputFolder) -> Flow:
    """Admit each valid stay unless it shares a day with an admitted stay in the same room."""
    return _stream_stay_admission(
        booking.where(is_valid(BOOKING)).withColumns(stay_range()),
        "room_no",
        ["lo", "hi"],
        output,
    )


def parking_admission(
    parking: DataFrame, booking: DataFrame, output: OutputFolder
) -> Flow:
    """Admit each valid request whose spot is free for the stay. ``booking`` must be static, with unique keys."""
    stays = materialize(booking.select(*BOOKING.key, "start_date", "end_date"))

    def with_stay_range(requests: DataFrame) -> DataFrame:
        return with_stay_dates(requests, stays).withColumns(stay_range())

    return _stream_stay_admission(
        parking.where(is_valid(PARKING)),
        "spot_no",
        ["booking_id"],
        output,
        with_stay_range,
    )


def table_admission(dining: DataFrame, output: OutputFolder) -> Flow:
    """Admit each valid reservation unless its time slot overlaps an admitted one for the same table and day."""
    reservations = dining.where(is_valid(DINING)).withColumns(sitting_range())
    table_exprs = "table_no", f"table_no DIV {_BLOCK_TABLES} AS tables"
    requests = reservations.selectExpr(
        "seq",
        "property_id",
        *_calendar_key_exprs("dining_date"),
        *table_exprs,
        "lo",
        "hi",
    )
    rule = AdmissionRule(
        ["block", "day", "tables"],
        ["lo", "hi", "property_id", "table_no"],
        _find_range_holders,
    )
    return stream_admission(
        requests, rule, ["seq", "property_id", *_BLOCKED_OR_NOT], output
    )


def shift_admission(
    reception_shift: DataFrame, cleaning_shift: DataFrame, output: OutputFolder
) -> Flow:
    """Assign each valid shift an ``outcome``: duplicate, over_quota or admitted."""
    shift_sources = (
        (reception_shift, RECEPTION_SHIFT, "slot"),
        (cleaning_shift, CLEANING_SHIFT, "room_no"),
    )
    requests = union_all(
        stream.where(is_valid(table)).selectExpr(
            "seq",
            f"'{table.name}' AS table_name",
            "property_id",
            *_calendar_key_exprs("shift_date"),
            f"string({post_col}) AS post",
            "employee_id",
            f"{MAX_SHIFTS_PER_DAY[table.name]} AS quota",
        )
        for stream, table, post_col in shift_sources
    )
    rule = AdmissionRule(
        ["table_name", "block", "day"],
        ["property_id", "post", "employee_id", "quota"],
        _find_shift_holders,
    )
    outcome_expr = "CASE WHEN holder = seq THEN 'admitted' WHEN holder < seq THEN 'duplicate' ELSE 'over_quota' END"
    return stream_admission(
        requests, rule, ["table_name", "seq", f"{outcome_expr} AS outcome"], output
    )


def _stream_stay_admission(
    stays: DataFrame,
    place: str,
    extra_cols: Sequence[str],
    output: OutputFolder,
    enrich: Callable | None = None,
) -> Flow:
    requests = stays.selectExpr(
        "seq",
        "property_id",
        f"{place} DIV {_BLOCK_PLACES} AS block",
        place,
        *extra_cols,
    )
    rule = AdmissionRule(
        ["property_id", "block"], ["lo", "hi", place], _find_range_holders
    )
    return stream_admission(
        requests, rule, ["seq", "property_id", place, *_BLOCKED_OR_NOT], output, enrich
    )


def _calendar_key_exprs(date_col: str) -> tuple[str, str]:
    return (
        f"unix_date({date_col}) AS day",
        f"property_id DIV {_BLOCK_PROPERTIES} AS block",
    )


def deduplicate_claims(df: DataFrame) -> DataFrame:
    """Deduplicate claims within each partition, keeping the minimum ``seq`` and maximum ``last_seq``.

    Uses ``mapInArrow`` because Spark does not allow a streaming aggregation here.
    """
    return df.mapInArrow(_first_claims, df.schema)


def _first_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        claims = pa.Table.from_batches([*buffer, batch])
        aggs = {
            name: agg
            for name, agg in (("seq", "min"), ("last_seq", "max"))
            if name in claims.column_names
        }
        deduplicated = claims.group_by(
            claims.drop(list(aggs)).column_names, use_threads=False
        ).aggregate(list(aggs.items()))
        deduplicated = deduplicated.rename_columns(
            {f"{name}_{agg}": name for name, agg in aggs.items()}
        )
        buffer = (
            deduplicated.select(claims.column_names).cast(batch.schema).to_batches()
        )
        if len(deduplicated) > _GATHERED_CLAIMS:
            yield from buffer
            buffer = []
    yield from buffer


def _evaluate_claims(
    rule: AdmissionRule, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add newly admitted claims to the state and yield results for rejected or duplicated claims."""
    first_seq_by_claim, duplicates = {}, set()
    for batch in batches:
        batch_claims = zip(*(batch[name].tolist() for name in rule.claim))
        for seq, last_seq, claim in zip(
            batch["seq"].tolist(), batch["last_seq"].tolist(), batch_claims
        ):
            if first_seq_by_claim.setdefault(claim, seq) != last_seq:
                first_seq_by_claim[claim] = min(seq, first_seq_by_claim[claim])
                duplicates.add(claim)
    admitted = read_state_rows(state)
    claims = sorted((seq, *claim) for claim, seq in first_seq_by_claim.items())
    claim_holders = list(zip(claims, rule.holders(admitted, claims)))
    if newly_admitted := [
        claim for claim, holder in claim_holders if holder == claim[0]
    ]:
        write_state_rows(state, admitted + newly_admitted)
    results = [
        (*key, *claim[1:], holder is not None, holder or 0)
        for claim, holder in claim_holders
        if holder != claim[0] or claim[1:] in duplicates
    ]
    if results:
        yield pd.DataFrame(
            results, columns=[*rule.state_key, *rule.claim, "is_held", "holder"]
        )


def _find_range_holders(admitted: list[tuple], claims: list[tuple]) -> list[int]:
    """For each claim, return the ``seq`` of the earliest overlapping admitted request, or its own if none."""
    intervals_by_resource = defaultdict(DisjointIntervals)
    holders = []
    for seq, lo, hi, *resource in admitted:
        intervals_by_resource[tuple(resource)].hold(lo, hi, seq)
    for seq, lo, hi, *resource in claims:
        intervals = intervals_by_resource[tuple(resource)]
        holders.append(min(intervals.meeting(lo, hi), default=seq))
        if holders[-1] == seq:
            intervals.hold(lo, hi, seq)
    return holders


def _find_shift_holders(admitted: list[tuple], claims: list[tuple]) -> list[int | None]:
    """Return each claim's holder: the first within-quota request for that property's slot or room that day."""
    holder_by_post = {
        (property_id, post): seq for seq, property_id, post, _, _ in admitted
    }
    shift_counts = Counter(
        (property_id, employee_id) for _, property_id, _, employee_id, _ in admitted
    )
    for seq, property_id, post, employee_id, quota in claims:
        if (property_id, post) not in holder_by_post and shift_counts[
            property_id, employee_id
        ] < quota:
            holder_by_post[property_id, post] = seq
            shift_counts[property_id, employee_id] += 1
    return [
        holder_by_post.get((property_id, post)) for _, property_id, post, _, _ in claims
    ]
