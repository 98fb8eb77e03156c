"""Check that order-dependent jobs match a sequential, row-by-row reference implementation."""

from collections import Counter
from datetime import date, timedelta

import pytest

from innledger.distributed import waves
from innledger.distributed.groups import get_max_task_rows
from innledger.distributed.waves import apply_in_order
from innledger.operators import admission, moves, renames
from innledger.operators.admission import accepted, admit_batch
from innledger.operators.database import Database
from innledger.plans import amendments, ingestion, loading
from innledger.schema import REQUEST_TABLES, get_ancestors
from innledger.sources.output import OutputFolder
from tests.support.clerk import admitted, clerk_for, group_rows
from tests.support.datasets import Dataset, assert_same_rows, on, tuples
from tests.support.plans import track_max_group_sizes
from tests.support.small_hotel import amendment, booking, make_small_hotel

on_all_datasets = on("sample", "tangled", "cramped", "empty")

RECORDING_JOBS = [
    (loading.record_bookings, "booking", ["booking_id"]),
    (loading.record_parking, "parking", ["spot_no", "booking_id"]),
    (loading.record_parking_compat, "legacy_parking", ["spot_no", "booking_id"]),
    (loading.record_dining, "dining", ["booking_id"]),
    (loading.record_reception_shifts, "reception_shift", ["employee_id"]),
    (loading.record_cleaning_shifts, "cleaning_shift", ["employee_id"]),
]


@on_all_datasets
@pytest.mark.parametrize(("job", "table", "shown"), RECORDING_JOBS)
def test_request_outcomes_match_reference(data, job, table, shown):
    columns = ["seq", "property_id", *shown, "outcome", "amount"]
    expected = [
        [getattr(row, name) for name in columns]
        for row in getattr(clerk_for(data), table)
    ]
    assert_same_rows(data.run(job), expected)


def test_only_conflicting_requests_are_processed_in_python(
    hotel, hotel_with, monkeypatch
):
    max_group_sizes = track_max_group_sizes(monkeypatch, admission, "label_rows")
    Database.load(hotel.source)
    assert max_group_sizes == [0] * 5
    Database.load(
        hotel_with(
            booking=[booking("N1", 18, 19, 101), booking("N2", 18, 19, 101, guests=9)]
        ).source,
        ["booking"],
    )
    assert max_group_sizes[5:] == [2]


def test_tangled_dataset_covers_all_request_outcomes(tangled):
    reference = clerk_for(tangled)
    outcomes = {
        table.name: {row.outcome for row in getattr(reference, table.name)}
        for table in REQUEST_TABLES
    }
    assert {
        name: len(observed) for name, observed in outcomes.items()
    } == dict.fromkeys(outcomes, 5) | {"booking": 6}


@pytest.mark.parametrize("table", REQUEST_TABLES, ids=lambda table: table.name)
def test_incremental_batch_outcomes_match_full_load(tangled, table):
    parent_db = Database.load(tangled.source, get_ancestors(table.name))
    parent_tables = {name: parent_db.admitted(name) for name in parent_db.judged}
    requests_df = tangled.source[table.name]
    stored_df = accepted(
        admit_batch(requests_df.where("seq < 0"), table, parent_tables)
    )
    outcomes_df = admit_batch(
        requests_df.where("seq >= 0"), table, parent_tables, stored_df
    )
    expected = [
        (row.seq, row.outcome)
        for row in getattr(clerk_for(tangled), table.name)
        if row.seq >= 0
    ]
    assert_same_rows(outcomes_df.select("seq", "outcome"), expected)


@on("sample", "tangled", "empty")
def test_load_database_summary_matches_reference(data):
    reference = clerk_for(data)
    shift_pay = sum(
        shift.amount for shifts in reference.shifts.values() for shift in shifts
    )
    stats = {
        "staff": (
            len(reference.staff),
            shift_pay
            + sum(employee.salary or 0 for employee in reference.staff.values()),
        ),
        "discount": (len(reference.offers), None),
        "client": (len(reference.clients), None),
        "room": (len(reference.rooms), None),
        "promotion": (len(reference.promotions), None),
        "booking": (len(reference.bills), sum(bill.total for bill in reference.bills)),
    }
    for name in ("parking", "dining", "reception_shift", "cleaning_shift"):
        rows = admitted(getattr(reference, name))
        stats[name] = (len(rows), sum(row.amount for row in rows))
    n_input = {name: len(data.rows(name)) for name in stats}
    expected = [
        (name, n_input[name], count, n_input[name] - count, amount)
        for name, (count, amount) in stats.items()
    ]
    assert_same_rows(data.run(loading.load_database), expected)


@on("sample", "tangled", "empty")
def test_settled_bills_include_only_admitted_charges(data):
    expected = [
        (
            bill.property_id,
            bill.booking_id,
            bill.client_id,
            bill.room_no,
            bill.start_date,
            bill.end_date,
            bill.amount,
        )
        + (
            sum(row.amount for row in bill.spots),
            sum(row.amount for row in bill.meals),
            bill.total,
        )
        for bill in clerk_for(data).bills
    ]
    assert_same_rows(data.run(loading.settle_bills), expected)


@on("sample", "tangled", "empty")
def test_payroll_is_grouped_by_entry_month(data):
    reference, expected = clerk_for(data), []
    entry_months = [
        row.entered_at.date().replace(day=1)
        for row in reference.reception_shift + reference.cleaning_shift
    ]
    opening_month = min(entry_months, default=None)
    for key, employee in reference.staff.items():
        if employee.role in ("cleaner", "receptionist"):
            shift_counts, monthly_pay = Counter(), Counter(
                {opening_month: employee.salary}
            )
            for shift in reference.shifts[key]:
                month = shift.entered_at.date().replace(day=1)
                shift_counts[month] += 1
                monthly_pay[month] += shift.amount
            expected += [
                (*key, month, shift_counts[month], amount)
                for month, amount in monthly_pay.items()
            ]
    assert_same_rows(data.run(loading.month_end_payroll), expected)


@on("sample", "tangled", "empty")
def test_owner_summary_covers_admitted_bills(data):
    reference, expected = clerk_for(data), []
    for key in group_rows(data.rows("room"), "property_id"):
        bills = group_rows(reference.bills, "property_id")[key]
        totals = [
            bill.total
            for bill in bills
            if bill.start_date.year == bill.end_date.year == 2018
        ]
        guests = [
            bill.guests
            for bill in bills
            if f"{bill.start_date:%Y-%m}" == f"{bill.end_date:%Y-%m}" == "2018-09"
        ]
        high_spenders = [
            reference.clients[(bill.client_id,)] for bill in bills if bill.total > 1000
        ]
        names = group_rows(high_spenders, "first_name", "last_name")
        n_both_services = sum(bool(bill.spots and bill.meals) for bill in bills)
        expected.append(
            (
                *key,
                sum(totals) if totals else None,
                sum(guests) or None,
                len(guests),
                len(names),
                n_both_services,
            )
        )
    assert_same_rows(data.run(loading.publish_owner_reports), expected)


@on_all_datasets
def test_text_booking_batch_is_processed_after_stored_bookings(data):
    reference = clerk_for(data)
    rows = data.text_rows("booking")
    outcomes = reference.enter_bookings(
        [row for row in rows if row.readable], reference.stays.values()
    )
    expected = [(row.seq, row.property_id, row.outcome, row.amount) for row in outcomes]
    expected += [
        (row.seq, row.property_id, "unreadable", None)
        for row in rows
        if not row.readable
    ]
    assert_same_rows(data.run(ingestion.admit_booking_batch), expected)


def test_appended_bookings_are_sequenced_after_stored_bookings(sample, tmp_path):
    output = OutputFolder(sample.spark, str(tmp_path))
    sample.run(ingestion.admit_booking_batch, output.path)
    rows = sorted(tuples(output.appended("booking"), "seq", "source_seq"))
    source_seqs = [source_seq for _, source_seq in rows if source_seq is not None]
    assert len({seq for seq, _ in rows}) == len(rows)
    assert source_seqs and [
        source_seq for _, source_seq in rows[-len(source_seqs) :]
    ] == sorted(source_seqs)

    sample.run(ingestion.admit_booking_batch, output.path)
    assert_same_rows(output.appended("booking").select("seq", "source_seq"), rows)
    amended_df, _ = moves.amend_bookings(
        output.appended("booking"),
        sample.source.kept("room"),
        sample.source["amendment"],
    )
    assert amended_df.count() == len(rows)


@on_all_datasets
def test_new_clients_require_unused_ids_and_offer_codes(data):
    offers = {row.offer_code for row in data.rows("discount") if row.valid}
    clients = {row.client_id: (row, None) for row in data.rows("client")}
    unused_offers = offers - {row.offer_code for row, _ in clients.values()}
    for row in data.text_rows("client"):
        if (
            row.valid
            and row.client_id not in clients
            and (row.offer_code is None or row.offer_code in unused_offers)
        ):
            clients[row.client_id] = (row, row.seq)
            unused_offers.discard(row.offer_code)
    expected = [
        (row.client_id, row.first_name, row.last_name, row.offer_code, seq)
        for row, seq in clients.values()
    ]
    assert_same_rows(data.run(ingestion.append_clients), expected)


@on_all_datasets
def test_booking_moves_are_applied_in_order(data, tmp_path):
    stays, outcomes = clerk_for(data).move_bookings()
    assert_same_rows(data.run(amendments.amend_bookings, str(tmp_path)), outcomes)
    stored_df = OutputFolder(data.spark, str(tmp_path)).latest("booking")
    expected = [
        (stay.seq, stay.room_no, stay.start_date, stay.end_date, stay.amount)
        for stay in stays
    ]
    assert_same_rows(
        stored_df.select("seq", "room_no", "start_date", "end_date", "total"), expected
    )


def test_wide_date_range_moves_respect_task_row_limit(
    cramped_spark, tmp_path, monkeypatch
):
    first_day = date(2019, 1, 1)
    rooms = (101, 102, 103, 201, 202, 203)
    days = [first_day + timedelta(5 * i) for i in range(40)]
    stays = [
        booking(f"{room}-{n}", day, day + timedelta(1), room)
        for room in rooms
        for n, day in enumerate(days)
    ]
    patches = [
        {"start_date": first_day, "end_date": days[-1], "room_no": room}
        for room in rooms
    ]
    patches += [
        {"start_date": day + timedelta(2), "end_date": day + timedelta(3)}
        for day in days[:2]
    ]
    feed = [
        amendment("booking", "set", stay, patch)
        for stay, patch in zip(stays[::13], patches * 2)
    ]
    data = Dataset.write(
        cramped_spark, tmp_path, make_small_hotel(booking=stays, amendment=feed)
    )
    max_group_sizes = track_max_group_sizes(monkeypatch, waves)
    _, outcomes_df = moves.amend_bookings(
        *(data.source[name] for name in ("booking", "room", "amendment"))
    )
    assert_same_rows(
        outcomes_df.drop("property_id", "booking_id"),
        clerk_for(data).move_bookings()[1],
    )
    assert len(max_group_sizes) > 1 and max(max_group_sizes) <= get_max_task_rows(
        cramped_spark
    )


@on_all_datasets
def test_client_rekeys_resolve_chains_and_swaps(data, tmp_path):
    assert_client_code_changes_applied(data, tmp_path)


def test_hot_key_rekeys_are_pruned_before_replay(cramped_spark, tmp_path, monkeypatch):
    def spy_apply_in_order(state_df, changes_df, *args):
        replay_counts.append(changes_df.count())
        return apply_in_order(state_df, changes_df, *args)

    rekeys, replay_counts = [], []
    for batch in range(4):
        rekeys += [
            ("C1", code)
            for code in ("C2", "N0-0", *(f"N{batch}-{i}" for i in range(100)))
        ]
        rekeys += [
            (code, "C1")
            for code in ("nobody", f"C{batch + 2}", *(f"N0-{i}" for i in range(100)))
        ]
    feed = [
        amendment("client", "rekey", {"client_id": old_id}, {"client_id": new_id})
        for old_id, new_id in rekeys
    ]
    monkeypatch.setattr(renames, "apply_in_order", spy_apply_in_order)
    assert_client_code_changes_applied(
        Dataset.write(cramped_spark, tmp_path, make_small_hotel(amendment=feed)),
        tmp_path / "out",
    )
    assert replay_counts[0] < len(rekeys) / 5


def assert_client_code_changes_applied(data, tmp_path):
    original_ids = {row.client_id: row.client_id for row in data.rows("client")}
    rekey_counts = Counter()
    for change in data.amendments("client", "rekey"):
        old_id = change.target["client_id"]
        new_id = (change.patch or {}).get("client_id")
        if old_id in original_ids and new_id is not None and new_id not in original_ids:
            original_ids[new_id] = original_ids.pop(old_id)
            rekey_counts[original_ids[new_id]] += 1
    booking_counts = Counter(row.client_id for row in data.rows("booking"))
    expected = [
        (orig, final, rekey_counts[orig], booking_counts[orig])
        for final, orig in original_ids.items()
    ]
    assert_same_rows(
        data.run(amendments.resolve_client_rekeys, str(tmp_path)), expected
    )

    final_ids = {orig: final for final, orig in original_ids.items()}
    stored_df = (
        OutputFolder(data.spark, str(tmp_path))
        .latest("booking")
        .select("seq", "client_id")
    )
    assert_same_rows(
        stored_df,
        [
            (row.seq, final_ids.get(row.client_id, row.client_id))
            for row in data.rows("booking")
        ],
    )
