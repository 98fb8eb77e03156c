"""Streaming jobs that process all available input and stop, persisting their tables and state in ``out_dir``.

With an ``inbox_dir``, each run ingests the files added there since the previous run and reads only
static tables from ``data_dir``. Without one, the stored tables are replayed in several batches.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from innledger.plans.inputs import SHIFT_TABLE_NAMES
from innledger.schema import BOOKING
from innledger.sources.output import OutputFolder
from innledger.sources.tables import InputFolder
from innledger.streaming import admission, balances, feeds, pricing
from innledger.streaming.runner import Flow, Inbox, replay, read_table_as_stream


def stream_bill_balances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Update each booking's parking and restaurant balance as postings arrive."""
    source = InputFolder(spark, data_dir)
    flow_factory = _with_accounts(balances.bill_balances, source, "booking")
    return _run_flow(flow_factory, source, ["parking", "dining"], out_dir, inbox_dir)


def stream_pay_balances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Update each cleaner's and receptionist's salary as shifts arrive."""
    source = InputFolder(spark, data_dir)
    flow_factory = _with_accounts(balances.pay_balances, source, "staff")
    return _run_flow(flow_factory, source, SHIFT_TABLE_NAMES, out_dir, inbox_dir)


def stream_room_admission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Accept or reject room requests as they arrive, recording the conflicting request for each rejection."""
    return _run_flow(
        admission.room_admission,
        InputFolder(spark, data_dir),
        ["booking"],
        out_dir,
        inbox_dir,
    )


def stream_table_admission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Accept or reject restaurant reservations as they arrive."""
    return _run_flow(
        admission.table_admission,
        InputFolder(spark, data_dir),
        ["dining"],
        out_dir,
        inbox_dir,
    )


def stream_parking_admission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Accept or reject parking requests as they arrive."""
    source = InputFolder(spark, data_dir)
    flow_factory = partial(admission.parking_admission, booking=source.kept("booking"))
    return _run_flow(flow_factory, source, ["parking"], out_dir, inbox_dir)


def stream_shift_admission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Enforce daily limits on reception and cleaning shifts as they arrive."""
    return _run_flow(
        admission.shift_admission,
        InputFolder(spark, data_dir),
        SHIFT_TABLE_NAMES,
        out_dir,
        inbox_dir,
    )


def stream_intake_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Parse incoming text rows into typed booking requests, deduplicating redelivered rows."""
    source = InputFolder(spark, data_dir)
    flow_factory = partial(feeds.typed_intake, table=BOOKING)
    return _run_flow(flow_factory, source, ["intake"], out_dir, inbox_dir).drop(
        "entered_at"
    )


def stream_room_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain current room rates from a change feed that may contain out-of-order or duplicate updates."""
    source = InputFolder(spark, data_dir)
    flow_factory = partial(feeds.room_rates, room=source["room"])
    return _run_flow(flow_factory, source, ["amendment"], out_dir, inbox_dir)


def stream_parking_pricing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Compute parking charges by joining the parking and booking streams, regardless of which side arrives first."""
    return _run_flow(
        pricing.parking_pricing,
        InputFolder(spark, data_dir),
        ["parking", "booking"],
        out_dir,
        inbox_dir,
    )


def stream_booking_pace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Aggregate each property's booking demand over a seven-day sliding window."""
    return _run_flow(
        feeds.booking_pace,
        InputFolder(spark, data_dir),
        ["booking"],
        out_dir,
        inbox_dir,
    )


def _with_accounts(
    flow_factory: Callable[..., Flow], source: InputFolder, table_name: str
) -> Callable[..., Flow]:
    """Wrap a flow factory so it also receives a stored accounts table, which the flow loads into state once."""

    def build_flow(output: OutputFolder, **streams: DataFrame) -> Flow:
        accounts_df = read_table_as_stream(
            next(iter(streams.values())), *source.locate(table_name)
        )
        return flow_factory(**streams, **{table_name: accounts_df}, output=output)

    return build_flow


def _run_flow(
    flow_factory: Callable[..., Flow],
    source: InputFolder,
    stream_names: Sequence[str],
    out_dir: str | None,
    inbox_dir: str | None,
) -> DataFrame:
    output = OutputFolder(source.spark, out_dir)
    if inbox_dir is None:
        return replay(
            {name: source[name] for name in stream_names}, flow_factory, output
        ).result()
    inbox = Inbox(source.spark, inbox_dir)
    return (
        flow_factory(**{name: inbox[name] for name in stream_names}, output=output)
        .catch_up()
        .result()
    )
