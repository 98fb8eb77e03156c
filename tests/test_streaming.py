"""Verify that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from innledger.plans import streams, streams_sql
from innledger.session import SHUFFLE_PARTITIONS_KEY
from innledger.sources.folders import Folder
from innledger.sources.output import OutputFolder
from innledger.streaming import admission, balances, feeds, pricing
from innledger.streaming.keyed_table import KeyedTable
from innledger.streaming.runner import Inbox, replay
from tests.support.clerk import admit_in_arrival_order, group_rows, meet
from tests.support.datasets import assert_same_rows, on, tuples
from tests.support.small_hotel import booking, make_cleaning_shift, dining, parking

on_all_datasets = on("sample", "tangled", "empty")


def valid(data, table_name):
    return [row for row in data.rows(table_name) if row.valid]


def decisions(rows, *columns):
    return [
        (
            row.seq,
            *(getattr(row, name) for name in columns),
            row.blocked_by is None,
            row.blocked_by,
        )
        for row in rows
    ]


def get_expected_room_decisions(data):
    return decisions(
        admit_in_arrival_order(
            valid(data, "booking"), ("property_id", "room_no"), meet
        ),
        "property_id",
        "room_no",
    )


def append_to_inbox(inbox, tables):
    for name, df in tables.items():
        df.write.parquet(f"{inbox.path}/{name}", mode="append")


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@on_all_datasets
def test_room_admission(data):
    assert_same_rows(
        data.run(streams.stream_room_admission), get_expected_room_decisions(data)
    )


@on_all_datasets
def test_table_admission(data):
    key_columns = ("property_id", "dining_date", "table_no")
    expected_rows = admit_in_arrival_order(
        valid(data, "dining"),
        key_columns,
        lambda a, b: abs(a.time_s - b.time_s) <= 10800,
    )
    assert_same_rows(
        data.run(streams.stream_table_admission),
        decisions(expected_rows, "property_id"),
    )


@on_all_datasets
def test_parking_admission(data):
    stays_by_key = group_rows(data.kept("booking"), "property_id", "booking_id")
    joined_rows = [
        SimpleNamespace(**vars(stay) | vars(row))
        for row in valid(data, "parking")
        for stay in stays_by_key[row.property_id, row.booking_id]
    ]
    key_columns = ("property_id", "spot_no")
    assert_same_rows(
        data.run(streams.stream_parking_admission),
        decisions(admit_in_arrival_order(joined_rows, key_columns, meet), *key_columns),
    )


@on_all_datasets
def test_shift_admission(data):
    expected = []
    for table_name, assignment_column, quota in (
        ("reception_shift", "slot", 1),
        ("cleaning_shift", "room_no", 6),
    ):
        for daily_shifts in group_rows(
            valid(data, table_name), "property_id", "shift_date"
        ).values():
            assignments = {}
            for row in daily_shifts:
                if getattr(row, assignment_column) in assignments:
                    outcome = "duplicate"
                elif list(assignments.values()).count(row.employee_id) == quota:
                    outcome = "over_quota"
                else:
                    outcome, assignments[getattr(row, assignment_column)] = (
                        "admitted",
                        row.employee_id,
                    )
                expected.append((table_name, row.seq, outcome))
    assert_same_rows(data.run(streams.stream_shift_admission), expected)


@pytest.mark.parametrize("deliveries", [1, 5])
def test_decisions_are_independent_of_batch_boundaries(tangled, output, deliveries):
    flow = replay(
        {"booking": tangled.source["booking"]},
        admission.room_admission,
        output,
        deliveries,
    )
    assert output.versions() == list(range(deliveries))
    assert_same_rows(flow.result(), get_expected_room_decisions(tangled))


def test_interrupted_replay_resumes_from_checkpoint(tangled, output, monkeypatch):
    def fail_second_commit(folder, name, original_touch=Folder.touch):
        if name.startswith("_committed/00000001"):
            raise OSError("stopped by the test")
        original_touch(folder, name)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patched.setattr(Folder, "touch", fail_second_commit)
        tangled.run(streams.stream_room_admission, output.path)
    for _ in range(2):
        assert_same_rows(
            tangled.run(streams.stream_room_admission, output.path),
            get_expected_room_decisions(tangled),
        )


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_batch_is_applied_exactly_once_on_restart(
    tangled, inbox, output, monkeypatch, published
):
    def run_stream():
        return tangled.run(streams.stream_bill_balances, output.path, inbox.path)

    def fail_commit(folder, name, original_touch=Folder.touch):
        if published:
            original_touch(folder, name)
        raise OSError("stopped by the test")

    append_to_inbox(
        inbox,
        {
            name: tangled.source[name].where("seq < 9e11")
            for name in ("parking", "dining")
        },
    )
    run_stream()
    append_to_inbox(
        inbox,
        {
            name: tangled.source[name].where("seq >= 9e11")
            for name in ("parking", "dining")
        },
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patched.setattr(Folder, "touch", fail_commit)
        run_stream()
    assert_same_rows(
        run_stream(), tangled.duck.execute(streams_sql.STREAM_BILL_BALANCES).fetchall()
    )


def test_unmatched_parking_is_buffered_across_restarts(tangled, inbox, output):
    booking_df = tangled.source["booking"]
    append_to_inbox(
        inbox, {"parking": tangled.source["parking"], "booking": booking_df.limit(0)}
    )
    flow = pricing.parking_pricing(inbox["parking"], inbox["booking"], output)
    flow.catch_up()
    assert flow.result().isEmpty()
    for condition in ("seq < 0", "seq >= 0"):
        append_to_inbox(inbox, {"booking": booking_df.where(condition)})
        flow.catch_up()
    assert_same_rows(
        flow.result(),
        tangled.duck.execute(streams_sql.STREAM_PARKING_PRICING).fetchall(),
    )


def test_pricing_does_not_store_a_state_row_per_booking(hotel_with, inbox, output):
    booking_ids = [f"N{i}" for i in range(200)]
    data = hotel_with(
        booking=[booking(booking_id, 1, 3, 101) for booking_id in booking_ids],
        parking=[parking(9, "N7")],
    )
    append_to_inbox(inbox, {name: data.source[name] for name in ("parking", "booking")})
    flow = pricing.parking_pricing(inbox["parking"], inbox["booking"], output)
    query = flow.start(availableNow=True)
    query.awaitTermination()
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 4
    )
    assert_same_rows(
        flow.result(), data.duck.execute(streams_sql.STREAM_PARKING_PRICING).fetchall()
    )


@pytest.mark.parametrize(
    ("make_flow", "names", "table", "written"),
    [
        (
            balances.bill_balances,
            ["parking", "dining", "booking"],
            "balances",
            (1, "B2", 3, 100 + 90 + 50, 1),
        ),
        (
            pricing.parking_pricing,
            ["parking", "booking"],
            "priced",
            (5, 1, 9, "B2", 50),
        ),
    ],
)
def test_incremental_batch_does_not_reread_previous_input_or_output(
    hotel_with, inbox, output, monkeypatch, make_flow, names, table, written
):
    source = hotel_with(parking=[parking(9, "B2", 10)]).source
    append_to_inbox(
        inbox,
        {
            name: source[name].where("seq < 5" if name == "parking" else "true")
            for name in names
        },
    )
    make_flow(*(inbox[name] for name in names), output).catch_up()
    append_to_inbox(inbox, {"parking": source["parking"].where("seq = 5")})
    with monkeypatch.context() as patched:
        patched.setattr(
            OutputFolder,
            "appended",
            lambda *_: pytest.fail("an earlier version was read"),
        )
        query = make_flow(*(inbox[name] for name in names), output).start(
            availableNow=True
        )
        query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    assert tuples(output.latest(table)) == [written]


def test_replay_rejects_changed_input(hotel, tangled, output):
    hotel.run(streams.stream_booking_pace, output.path)
    with pytest.raises(ValueError, match="other rows"):
        tangled.run(streams.stream_booking_pace, output.path)


def test_state_is_keyed_by_property_and_date(hotel_with, inbox, tmp_path):
    days = range(1, 29)
    data = hotel_with(
        dining=[dining(day, "9:00", 1) for day in days],
        cleaning_shift=[make_cleaning_shift(day, 101, "E3") for day in days],
    )
    append_to_inbox(
        inbox,
        {
            name: data.source[name]
            for name in ("dining", "reception_shift", "cleaning_shift")
        },
    )
    table_flow = admission.table_admission(
        inbox["dining"], OutputFolder(data.spark, f"{tmp_path}/tables")
    )
    shift_flow = admission.shift_admission(
        inbox["reception_shift"], inbox["cleaning_shift"], OutputFolder(data.spark)
    )
    for flow, expected_key_count in ((table_flow, 28), (shift_flow, 28 + 2)):
        query = flow.start(availableNow=True)
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == expected_key_count


def test_duplicate_claims_for_hot_key_are_deduplicated_before_join(
    hotel_with, inbox, output
):
    source = hotel_with(parking=[parking(9, "B2")] * 3000).source
    append_to_inbox(inbox, {"parking": source["parking"]})
    flow = admission.parking_admission(inbox["parking"], source["booking"], output)
    plan = flow.rows._jdf.queryExecution().analyzed().toString()
    assert "_first_claims" in plan.partition("Join")[2]
    assert_same_rows(
        flow.catch_up().result().groupBy("blocked_by").count(), [(None, 5), (5, 2999)]
    )


def test_claims_are_deduplicated_incrementally(monkeypatch):
    monkeypatch.setattr(admission, "_GATHERED_CLAIMS", 5)
    batches = (
        pa.record_batch({"seq": range(10 * n, 10 * n + 10), "claim": [0] * 9 + [n]})
        for n in range(100)
    )
    assert next(admission._first_claims(batches)).to_pydict() == {
        "seq": [0, 19, 29, 39, 49, 59],
        "claim": [*range(6)],
    }
    assert len(list(batches)) == 94


def test_stale_and_redelivered_rates_do_not_overwrite_newer_rates(
    tangled, inbox, output
):
    for condition in ("seq >= 3e12", "seq < 3e12", "seq < 5e12"):
        append_to_inbox(
            inbox, {"amendment": tangled.source["amendment"].where(condition)}
        )
        flow = feeds.room_rates(inbox["amendment"], tangled.source["room"], output)
        flow.catch_up()
    assert_same_rows(
        flow.result(), tangled.duck.execute(streams_sql.STREAM_ROOM_RATES).fetchall()
    )


def test_running_flow_respects_max_files_per_trigger(tangled, inbox, output):
    append_to_inbox(inbox, {"booking": tangled.source["booking"].repartition(3)})
    flow = feeds.booking_pace(
        Inbox(inbox.spark, inbox.path, max_files=1)["booking"], output
    )
    query = flow.start(processingTime="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert output.versions() == [0, 1, 2]
    assert_same_rows(
        flow.result(), tangled.duck.execute(streams_sql.STREAM_BOOKING_PACE).fetchall()
    )


def test_local_stream_caps_state_partitions_at_core_count(spark, hotel, tmp_path):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "2000")
    streams.stream_booking_pace(session, hotel.path, str(tmp_path))
    assert (
        len(list(tmp_path.glob("_checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "2000"


def test_keyed_table_skips_versions_before_latest_snapshot(spark, output):
    def make_balances_df(*pairs):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS t(code, balance)"
        )

    table = KeyedTable(
        output,
        "balances",
        ["code"],
        initial=make_balances_df(("a", 0), ("b", 0)),
        snapshot_every=2,
    )
    for batch_id, change in enumerate([("a", 1), ("c", 2), ("a", 3), ("d", 4)]):
        table.upsert(make_balances_df(change), batch_id)
    assert_same_rows(table.read(), [("a", 3), ("b", 0), ("c", 2), ("d", 4)])
    assert_same_rows(table.before(2), [("a", 1), ("b", 0), ("c", 2)])
    assert {int(path.split("/")[-3][:8]) for path in table.read().inputFiles()} == {
        2,
        3,
    }
