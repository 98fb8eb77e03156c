"""Tables that jobs write to their output folder, in addition to the result they return."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from innledger.plans import amendments, ingestion, integrity, loading, streams
from innledger.sources.output import OutputFolder
from tests.support.datasets import assert_same_rows, tuples
from tests.support.small_hotel import (
    amendment,
    booking,
    make_reception_shift,
    dining,
    september,
    text_row,
)

# Synthetic text rows; the last three are intentionally malformed.
TEXT_ROWS = [
    text_row(
        "booking", "N1  ", "1-oct-2018", "3-Oct-2018", "101", "2", "0", None, "C2"
    ),
    text_row("room", "401", "2", "80.005", "0"),
    text_row("booking", "N2", "31-Feb-2018"),
    text_row("booking", "N3"),
    text_row("minibar", "cola"),
]


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path))


def test_record_dining_bills_admitted_rows_and_quarantines_rejected_rows(
    hotel_with, output
):
    data = hotel_with(
        dining=[
            dining(17, "20:00", 6, 2, 10, "B1"),
            dining(17, "21:00", 6, 2, 99, "B1"),
        ]
    )
    data.run(loading.record_dining, output.path)
    assert tuples(output.latest("booking").where("booking_id = 'B1'"), "total") == [
        (Decimal("35.63") + 75 + 20,)
    ]
    assert output.latest("dining").count() == 9
    assert tuples(output.latest("quarantine/dining"), "price_per_seat", "outcome") == [
        (99, "table_taken")
    ]


def test_payroll_partitions_payslips_by_month_and_resets_only_shift_workers(
    hotel_with, output, tmp_path
):
    late_entry = {
        **make_reception_shift(30, "Notte", 10, "E1"),
        "entered_at": datetime(2018, 10, 2),
    }
    hotel_with(reception_shift=[late_entry]).run(loading.month_end_payroll, output.path)
    assert sorted(path.name for path in tmp_path.glob("*/payslips/month=*")) == [
        "month=2018-09-01",
        "month=2018-10-01",
    ]
    payslips = (
        output.latest("payslips").where("employee_id = 'E1'").select("month", "paid")
    )
    assert_same_rows(payslips, [(september(1), 120), (date(2018, 10, 1), 60)])
    salaries = output.latest("staff").select("role", "salary").distinct()
    assert_same_rows(
        salaries,
        [("employee", None), ("manager", 5500), ("cleaner", 0), ("receptionist", 0)],
    )


def test_owner_reports_are_stored_sorted(hotel, output):
    hotel.run(loading.publish_owner_reports, output.path, threshold=700)
    assert sorted(tuples(output.latest("high_spenders"), "last_name")) == [
        ("Lane",),
        ("Stone",),
    ]
    for name, expected_count in (("both_services", 3), ("salary_roster", 8)):
        last_names = tuples(output.latest(name), "last_name")
        assert len(last_names) == expected_count and last_names == sorted(last_names)


def test_ingest_intake_stages_parsed_rows_and_quarantines_raw_bad_rows(
    hotel_with, output
):
    hotel_with(intake=TEXT_ROWS).run(ingestion.ingest_intake, output.path)
    assert tuples(output.appended("staging/booking"), "booking_id", "start_date") == [
        ("N1", date(2018, 10, 1))
    ]
    assert tuples(output.appended("staging/room")) == [
        (2, 1, 401, 2, Decimal("80.01"), 0)
    ]
    assert sorted(tuples(output.appended("quarantine"), "fields", "outcome")) == [
        (["N2", "31-Feb-2018"], "unreadable"),
        (["N3"], "invalid"),
        (["cola"], "unknown_table"),
    ]


def test_stream_quarantines_redelivered_bad_rows_once(hotel_with, output, tmp_path):
    data = hotel_with(intake=TEXT_ROWS)
    for _ in range(2):
        data.source["intake"].write.parquet(f"{tmp_path}/inbox/intake", mode="append")
        parsed_df = data.run(
            streams.stream_intake_bookings, output.path, f"{tmp_path}/inbox"
        )
    assert tuples(parsed_df, "booking_id") == [("N1",)]
    assert_same_rows(
        output.appended("quarantine").select("seq", "outcome"),
        [(3, "unreadable"), (4, "invalid")],
    )


def test_upsert_quarantines_new_client_with_incomplete_name(hotel_with, output):
    patches = [
        ("N1", {"first_name": "Kim"}),
        ("N1", {"last_name": "Zane"}),
        ("N2", {"first_name": "Lee"}),
    ]
    data = hotel_with(
        amendment=[
            amendment("client", "set", {"client_id": code}, patch)
            for code, patch in patches
        ]
    )
    data.run(amendments.upsert_clients, output.path)
    assert tuples(output.latest("client").where("action = 'inserted'")) == [
        ("N1", "Kim", "Zane", None, "inserted")
    ]
    assert tuples(output.latest("quarantine"), "seq", "client_id") == [(3, "N2")]


def test_skipped_dining_changes_are_quarantined_with_reason(hotel_with, output):
    dining_key = {"dining_date": september(17), "time_s": 13 * 3600, "table_no": 6}
    changes = [
        ("set", {"seats": 0}),
        ("add", {"seats": 1}),
        ("delete", None),
        ("set", {"seats": 2}),
    ]
    data = hotel_with(
        amendment=[amendment("dining", op, dining_key, patch) for op, patch in changes]
    )
    assert data.run(amendments.merge_dining_changes, output.path).count() == 7
    skipped_df = output.latest("quarantine").select("seq", "outcome")
    assert_same_rows(skipped_df, [(1, "invalid"), (2, "unknown_op"), (4, "no_target")])


def test_scorecard_stores_each_bad_row_with_its_category(hotel_with, output):
    bad_rows = [
        booking("N1", 2, 1, 999),
        booking("B1", 1, 2, 999),
        booking("N2", 1, 2, 999),
    ]
    hotel_with(booking=bad_rows).run(integrity.integrity_scorecard, output.path)
    stored_df = output.latest("booking").select("booking_id", "category")
    assert_same_rows(
        stored_df, [("N1", "invalid"), ("B1", "repeated"), ("N2", "orphaned")]
    )
