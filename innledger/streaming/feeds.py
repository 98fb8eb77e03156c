"""Flows for streams with out-of-order, late or duplicate rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.functions.dates import nights
from innledger.functions.rules import is_valid
from innledger.operators.changes import rate_changes
from innledger.operators.intake import (
    validate_rows,
    get_quarantined_rows,
    get_staged_rows,
)
from innledger.schema import BOOKING, ROOM, Table
from innledger.sources.output import OutputFolder
from innledger.streaming.arrivals import deduplicate_by_first_arrival
from innledger.streaming.keyed_table import KeyedTable
from innledger.streaming.runner import Flow


def typed_intake(intake: DataFrame, table: Table, output: OutputFolder) -> Flow:
    """Deduplicate and parse raw text rows for ``table``, appending valid rows and quarantining the rest."""

    def write_batch(validated_df: DataFrame, batch_id: int) -> None:
        output.publish(
            {
                table.name: get_staged_rows(validated_df, table),
                "quarantine": get_quarantined_rows(validated_df),
            },
            batch_id,
        )

    deduplicated_df = deduplicate_by_first_arrival(
        intake.where(F.col("table_name") == table.name), ["seq"]
    )
    return Flow(
        validate_rows(deduplicated_df, [table]),
        output,
        write_batch,
        partial(output.appended, table.name),
    )


def room_rates(amendment: DataFrame, room: DataFrame, output: OutputFolder) -> Flow:
    """Maintain current room rates. The state keeps each room's latest change, so stale updates are ignored."""
    key_cols = list(ROOM.key)
    initial_rates = room.selectExpr(
        *key_cols, "nightly_rate", "bigint(NULL) AS last_seq"
    )
    rates_table = KeyedTable(output, "room_rates", key_cols, initial=initial_rates)
    latest_rates = (
        rate_changes(amendment)
        .groupBy(*key_cols)
        .agg(
            F.max_by("nightly_rate", "seq").alias("nightly_rate"),
            F.max("seq").alias("last_seq"),
        )
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        rates_table.upsert(updates_df.join(room, key_cols, "left_semi"), batch_id)

    return Flow(latest_rates, output, write_batch, rates_table.read)


def booking_pace(
    booking: DataFrame, output: OutputFolder, window_days: int = 7
) -> Flow:
    """Aggregate requests, room nights and guests per property over sliding windows starting each midnight.

    There is no watermark, so late requests still count toward the windows containing their ``entered_at``.
    The state holds one row per property and day.
    """
    pace_table = KeyedTable(output, "booking_pace", ["property_id", "window_start"])
    window_totals = (
        booking.where(is_valid(BOOKING))
        .groupBy("property_id", F.window("entered_at", f"{window_days} days", "1 day"))
        .agg(
            F.count("*").alias("requests"),
            F.sum(nights()).alias("room_nights"),
            F.sum("guests").alias("guests"),
        )
        .selectExpr(
            "property_id",
            "date(window.start) AS window_start",
            "requests",
            "room_nights",
            "guests",
        )
    )
    return Flow(window_totals, output, pace_table.upsert, pace_table.read)
