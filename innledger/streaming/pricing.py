"""Price parking requests using a stateful stream-stream join with bookings."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from innledger.functions.dates import stay_range
from innledger.functions.rules import is_valid
from innledger.operators.billing import spot_charge
from innledger.schema import BOOKING, PARKING
from innledger.sources.output import OutputFolder
from innledger.streaming.admission import deduplicate_claims
from innledger.streaming.runner import Flow
from innledger.streaming.state import (
    PACKED_STATE_SCHEMA,
    write_state_rows,
    read_state_rows,
)

_NUM_SHARDS = 4

# Stays and requests share one event schema. Spot 0 is never valid in a request, so it is the sentinel for a stay.
_STAY_MARKER = 0
_EVENT_COLUMNS = ("booking_id", "spot_no", "seq", "cents", "lo", "hi")
_MATCH_COLUMN_TYPES = {
    **{name: PARKING.types[name] for name in ("seq", *PARKING.key)},
    "cents": "int",
    "lo": "int",
    "hi": "int",
}


def parking_pricing(
    parking: DataFrame, booking: DataFrame, output: OutputFolder
) -> Flow:
    """Append each parking request's ``charge`` as soon as both the request and its booking have arrived.

    Each stream must arrive in ``seq`` order across batches, and only the first valid row per key is used.
    Stays and requests are buffered in streaming state, so earlier batches are never reread. The overhead of
    a state row far exceeds that of a single stay, so each row holds a whole shard of a property's booking IDs.
    """
    requests = parking.where(is_valid(PARKING)).selectExpr(
        "seq", *PARKING.key, "int(daily_rate * 100) AS cents", "0 AS lo", "0 AS hi"
    )
    stays = booking.where(is_valid(BOOKING)).withColumns(stay_range())
    stays = stays.selectExpr(
        "seq", *BOOKING.key, f"{_STAY_MARKER}S AS spot_no", "0 AS cents", "lo", "hi"
    )
    date_exprs = (
        "date_from_unix_date(lo) AS start_date",
        "date_from_unix_date(hi) AS end_date",
    )
    matched_df = (
        deduplicate_claims(requests.unionByName(stays))
        .selectExpr("*", f"pmod(hash(booking_id), {_NUM_SHARDS}) AS shard")
        .groupBy("property_id", "shard")
        .applyInPandasWithState(
            _match_requests_to_stays,
            outputStructType=", ".join(map(" ".join, _MATCH_COLUMN_TYPES.items())),
            stateStructType=PACKED_STATE_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .selectExpr("seq", *PARKING.key, "cents * 0.01 AS daily_rate", *date_exprs)
    )

    def write_batch(priced_df: DataFrame, batch_id: int) -> None:
        output.publish({"priced": priced_df}, batch_id)

    charges = matched_df.select("seq", *PARKING.key, spot_charge().alias("charge"))
    return Flow(
        charges, output, write_batch, partial(output.appended, "priced"), "append"
    )


def _match_requests_to_stays(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add new events to the state and yield the request-stay pairs first matched in this batch."""
    seen_events, new_events = {row[:2]: row for row in read_state_rows(state)}, {}
    for batch in batches:
        for row in zip(*(batch[name].tolist() for name in _EVENT_COLUMNS)):
            if (
                event_key := row[:2]
            ) not in seen_events and row < new_events.setdefault(event_key, row):
                new_events[event_key] = row
    if not new_events:
        return
    seen_events |= new_events
    write_state_rows(state, seen_events.values())
    matches = [
        (seq, key[0], spot_no, booking_id, cents, *stay[-2:])
        for booking_id, spot_no, seq, cents, _, _ in seen_events.values()
        if spot_no != _STAY_MARKER
        and (stay := seen_events.get((booking_id, _STAY_MARKER)))
        and ((booking_id, spot_no) in new_events or stay[:2] in new_events)
    ]
    if matches:
        yield pd.DataFrame(matches, columns=list(_MATCH_COLUMN_TYPES))
