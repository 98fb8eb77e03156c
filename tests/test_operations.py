"""Check that applying feeds to a stored database matches a sequential, row-by-row reference implementation."""

from decimal import Decimal

import pytest

from innledger.distributed import waves
from innledger.distributed.groups import get_max_task_rows
from innledger.operators import conflicts
from innledger.operators.integrity import check_foreign_keys, check_unique
from innledger.plans import amendments, loading, operations, reports, staffing
from innledger.schema import CLIENT, TABLES
from innledger.sources.folders import Folder
from innledger.sources.output import OutputFolder
from innledger.sources.tables import InputFolder
from tests.support.bookkeeper import Bookkeeper, after_backlog
from tests.support.datasets import Dataset, assert_same_rows, on, tuples
from tests.support.plans import track_max_group_sizes
from tests.support.small_hotel import (
    amendment,
    september,
    make_small_hotel,
    make_staff_rows,
)
from tests.support.tangled_chain import generate_hotel_chain

STAGES = ["admit_intake", "amend_shifts", "amend_clients"]


def get_final_balances(reference):
    bookings = reference.rows(
        "booking",
        [
            "property_id",
            "booking_id",
            "client_id",
            "room_no",
            "start_date",
            "end_date",
            "total",
        ],
    )
    staff = reference.rows("staff", ["employee_id", "role", "salary"])
    return [("booking", f"{row[0]}/{row[1]}", *row[2:]) for row in bookings] + [
        ("staff", f"{row[0]}/{row[1]}", None, None, None, None, row[2]) for row in staff
    ]


def assert_same_tables(stored_tables, reference):
    for name, table in TABLES.items():
        assert_same_rows(
            stored_tables.verify(name)[name], reference.rows(name, table.columns)
        )


@on("sample", "tangled", "empty")
def test_individual_stages_and_full_pipeline_match_reference(data):
    results = data.collect_all(
        {name: getattr(operations, name) for name in ["operate_database", *STAGES]}
    )
    for name in STAGES:
        assert_same_rows(results[name].result()[1], getattr(Bookkeeper(data), name)())
    assert_same_rows(
        results["operate_database"].result()[1], get_final_balances(after_backlog(data))
    )


def test_tangled_dataset_covers_all_amendment_outcomes(tangled):
    shift_outcomes, client_outcomes = (
        {row[2] for row in getattr(Bookkeeper(tangled), name)()} for name in STAGES[1:]
    )
    assert shift_outcomes == {
        "no_target",
        "deleted",
        "invalid",
        "orphan",
        "over_quota",
        "applied",
    }
    assert client_outcomes == {"no_target", "orphan", "offer_taken", "applied"}


@pytest.mark.parametrize("name", STAGES[1:])
def test_amendments_skewed_by_day_or_offer_are_applied_in_bounded_batches(
    cramped_spark, tmp_path, monkeypatch, name
):
    feed = []
    for i in range(24):
        shift_key = {
            "shift_date": september(7),
            "slot": ("Notte", "Sera", "Mattino")[i // 5 % 3],
        }
        shift_patch = {
            "employee_id": ("E4", "E1", "E8", "E9", "E7")[i * i % 7 % 5],
            "rate": Decimal(i - 1),
        }
        feed.append(
            amendment(
                "reception_shift",
                "delete" if i == 17 else "set",
                shift_key,
                shift_patch,
            )
        )
        client_patch = {"offer_code": f"D{1 + i * i % 7 % 4}", "last_name": f"Name {i}"}
        feed.append(
            amendment(
                "client", "set", {"client_id": f"C{1 + i // 5 % 3}"}, client_patch
            )
        )
    offers = [{"offer_code": code, "pct": 5} for code in ("D3", "D4")]
    data = Dataset.write(
        cramped_spark, tmp_path, make_small_hotel(amendment=feed, discount=offers)
    )
    max_group_sizes = track_max_group_sizes(monkeypatch, waves)
    assert_same_rows(
        data.run(getattr(operations, name)), getattr(Bookkeeper(data), name)()
    )
    assert len(max_group_sizes) == 3 and max(max_group_sizes) <= get_max_task_rows(
        cramped_spark
    )


def test_incremental_backlog_is_applied_exactly_once_after_failure(
    spark, tmp_path_factory, monkeypatch
):
    def fail_before_deletes(folder, name, original_touch=Folder.touch):
        if output.versions_with("decisions/amend_bookings"):
            raise OSError("stopped by the test")
        original_touch(folder, name)

    tables = generate_hotel_chain(seed=2)
    partial_tables = tables | {
        "intake": [row for row in tables["intake"] if row["seq"] < 10**12]
    }
    partial, full = (
        Dataset.write(spark, tmp_path_factory.mktemp("feed"), rows)
        for rows in (partial_tables, tables)
    )
    output = OutputFolder(spark, str(tmp_path_factory.mktemp("out")))
    partial.run(operations.admit_intake, output.path)
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patched.setattr(Folder, "touch", fail_before_deletes)
        full.run(operations.operate_database, output.path)
    assert_same_rows(
        full.run(operations.operate_database, output.path),
        get_final_balances(after_backlog(full)),
    )

    stored_tables = InputFolder(spark, output.path)
    assert_same_tables(stored_tables, after_backlog(full))
    expected = [
        (seq, outcome)
        for seq, _, outcome, *_ in Bookkeeper(full).admit_intake()
        if outcome != "admitted"
    ]
    quarantine_df = output.appended(
        "quarantine/admit_intake", output.versions_with("quarantine/admit_intake")
    )
    assert_same_rows(quarantine_df.select("seq", "outcome"), expected)
    violation_dfs = [
        check_foreign_keys(stored_tables),
        check_unique(stored_tables["client"], CLIENT, CLIENT.also_unique),
        conflicts.room_conflicts(stored_tables["booking"]),
        conflicts.double_shifts(stored_tables["reception_shift"]),
        conflicts.cleaning_overload(stored_tables["cleaning_shift"]),
    ]
    assert (
        all(df.isEmpty() for df in violation_dfs)
        and not output.latest("reports/summary").isEmpty()
    )


def test_jobs_chained_through_output_folders_preserve_rows_and_columns(
    hotel_with, tmp_path
):
    dining_key = {"dining_date": september(17), "time_s": 13 * 3600, "table_no": 6}
    bonus = amendment(
        "staff",
        "add",
        {"employee_id": "E1", "role": "receptionist"},
        {"salary": Decimal(5)},
    )
    data = hotel_with(
        amendment=[bonus, amendment("dining", "set", dining_key, {"seats": 4})]
    )
    path = data.path
    for job in (
        loading.load_database,
        amendments.adjust_salaries,
        amendments.merge_dining_changes,
        staffing.payroll_reset,
    ):
        result_df = job(data.spark, path, f"{tmp_path}/{job.__name__}")
        path = f"{tmp_path}/{job.__name__},{path}"

    assert tuples(result_df.where("employee_id = 'E1'"), "paid_out", "salary") == [
        (120 + 5, 0)
    ]
    stored_tables = InputFolder(data.spark, path).verify(*TABLES)
    assert all(stored_tables[name].count() == len(data.rows(name)) for name in TABLES)
    assert tuples(stored_tables["dining"].where("seq = 1"), "seats") == [(4,)]
    total_df = reports.checkout_total(
        data.spark, path, 1, 303, september(20), september(25)
    )
    assert tuples(total_df) == [(Decimal("1252.50"),)] and all(
        "/booking/" in file for file in total_df.inputFiles()
    )


def test_payroll_reset_leaves_invalid_staff_unchanged(hotel_with, tmp_path):
    data = hotel_with(
        staff=[
            {**row, "salary": Decimal(-7)}
            for row in make_staff_rows("E10 Kim Zane", "cleaner")
        ]
    )
    assert (
        data.run(staffing.payroll_reset, str(tmp_path))
        .where("employee_id = 'E10'")
        .isEmpty()
    )
    staff_df = InputFolder(data.spark, str(tmp_path))["staff"]
    assert tuples(staff_df.where("employee_id = 'E10'"), "salary") == [(-7,), (-7,)]
