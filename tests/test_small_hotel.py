"""Hand-computed results for one small hotel, and boundary cases for each rule."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from innledger.functions.dates import Period
from innledger.operators import reports as report_operators
from innledger.operators.admission import admit_batch
from innledger.plans import (
    amendments,
    billing,
    integrity,
    loading,
    reports,
    scheduling,
    staffing,
)
from innledger.plans.inputs import load_clean_folio
from innledger.schema import TABLES
from innledger.sources.output import OutputFolder
from tests.support.datasets import assert_same_rows, tuples
from tests.support.small_hotel import (
    MIDSUMMER,
    PROPERTY_ID,
    amendment,
    booking,
    make_cleaning_shift,
    make_reception_shift,
    dining,
    parking,
    september,
    make_staff_rows,
)

# Room, parking and restaurant charges, and the total.
EXPECTED_BILLS = {
    "B1": "35.63 30 75 140.63",
    "B2": "1062.50 100 90 1252.50",
    "B3": "243 0 50 293",
    "B4": "317.50 135 225 677.50",
    "B5": "140 0 80 220",
    "B6": "1500 90 0 1590",
    "B7": "140.25 0 100 240.25",
    "B8": "600 0 200 800",
}

EXPECTED_ROSTER = [
    ("Max", "Alder", Decimal("28.50")),
    ("Gia", "Ash", Decimal("17.50")),
    ("Meg", "Gray", Decimal("59.50")),
    ("Amy", "Mace", 54),
    ("Ray", "Marsh", 54),
    ("Sue", "Moor", 54),
    ("Mat", "Park", 120),
    ("Al", "Tate", 48),
]


def october_date(day: int) -> date:
    return date(2018, 10, day)


@pytest.mark.parametrize(
    ("job", "differences"),
    [
        (billing.booking_folio, {}),
        (billing.booking_folio_compat, {"B1": "35.62 30 75 140.62"}),
    ],
)
def test_bills(hotel, job, differences):
    bills = hotel.run(job).select("booking_id", *billing.CHARGES)
    assert_same_rows(
        bills,
        [
            (code, *map(Decimal, amounts.split()))
            for code, amounts in (EXPECTED_BILLS | differences).items()
        ],
    )


def test_amount_due_at_checkout(hotel):
    total_df = hotel.run(
        reports.checkout_total, PROPERTY_ID, 303, september(20), september(25)
    )
    assert tuples(total_df) == [(Decimal("1252.50"),)]


def test_client_stays_are_sorted_chronologically(hotel):
    assert tuples(hotel.run(reports.client_stays, "C1"), "room_no") == [
        (303,),
        (301,),
        (101,),
    ]


def test_owner_reports(hotel):
    assert tuples(hotel.run(reports.period_revenue)) == [
        (PROPERTY_ID, Decimal("5213.88"))
    ]
    assert tuples(hotel.run(reports.period_guests)) == [(PROPERTY_ID, 27, 8)]
    assert_same_rows(
        hotel.run(reports.high_spenders), [("Sam", "Lane"), ("Mia", "Stone")]
    )
    both_services = tuples(hotel.run(reports.both_services), "last_name", "booking_id")
    assert both_services == [("Dale", "B4"), ("Lane", "B2"), ("Stone", "B1")]


def test_high_spenders_threshold_is_exclusive(hotel):
    assert tuples(hotel.run(reports.high_spenders, 1252.5)) == [("Mia", "Stone")]


def test_staff_lookups(hotel):
    rota = hotel.run(staffing.reception_rota, employee_id="E1").select(
        "shift_date", "slot"
    )
    assert_same_rows(rota, [(september(7), "Notte"), (september(8), "Notte")])
    workload = hotel.run(staffing.cleaning_workload, employee_id="E3")
    assert_same_rows(workload, [("E3", september(17), 2), ("E3", september(19), 6)])


def test_salary_roster_is_sorted_and_registered_as_view(hotel):
    assert tuples(hotel.run(staffing.salary_roster)) == EXPECTED_ROSTER
    assert tuples(hotel.spark.sql("SELECT * FROM salary_roster")) == EXPECTED_ROSTER


def test_salary_roster_deduplicates_on_name_and_pay(hotel_with):
    namesakes = make_staff_rows("E10 Kim Zane", "cleaner") + make_staff_rows(
        "E11 Kim Zane", "receptionist"
    )
    assert tuples(hotel_with(staff=namesakes).run(staffing.salary_roster)) == [
        *EXPECTED_ROSTER,
        ("Kim", "Zane", 0),
    ]


def test_load_database_stores_all_rows_and_registers_views(hotel):
    summary = hotel.run(loading.load_database)
    assert tuples(summary.selectExpr("sum(stored)", "sum(refused)")) == [(75, 0)]
    assert tuples(hotel.spark.sql("SELECT sum(total) FROM stored_booking")) == [
        (Decimal("5213.88"),)
    ]
    assert (
        tuples(hotel.spark.sql("SELECT * FROM stored_salary_roster")) == EXPECTED_ROSTER
    )


def test_compat_load_bills_one_cent_less_and_admits_nested_parking_stay(hotel_with):
    summary = hotel_with(parking=[parking(4, "B1", 20)]).run(
        loading.load_database, compat=True
    )
    assert tuples(summary.where("table_name = 'booking'"), "amount") == [
        (Decimal("5213.87") + 20,)
    ]


@pytest.mark.parametrize(
    "audit",
    [
        integrity.check_domain,
        integrity.check_not_null,
        integrity.check_predicates,
        integrity.check_primary_key,
        integrity.check_unique,
        integrity.check_foreign_keys,
        scheduling.room_conflicts,
        scheduling.parking_conflicts,
        scheduling.table_conflicts,
        scheduling.over_capacity,
        scheduling.double_shifts,
        scheduling.cleaning_overload,
    ],
)
def test_valid_dataset_passes_every_audit(hotel, audit):
    assert hotel.run(audit).isEmpty()


@pytest.mark.parametrize(
    ("table", "rows", "outcomes", "audit", "findings"),
    [
        (
            "booking",
            [booking("N1", 19, 20, 201)],
            "room_taken",
            scheduling.room_conflicts,
            1,
        ),
        (
            "booking",
            [booking("N1", 13, 15, 303)],
            "room_taken",
            scheduling.room_conflicts,
            1,
        ),
        (
            "booking",
            [booking("N1", 14, 15, 303)],
            "admitted",
            scheduling.room_conflicts,
            0,
        ),
        (
            "booking",
            [booking("N1", 23, 28, 103, guests=4)],
            "capacity",
            scheduling.over_capacity,
            1,
        ),
        (
            "booking",
            [booking("N1", 17, 18, 101)],
            "duplicate",
            integrity.check_primary_key,
            1,
        ),
        ("booking", [booking("B1", 1, 2, 101)], "duplicate", integrity.check_unique, 1),
        (
            "booking",
            [booking("N1", 1, 2, 101, client_id="c1")],
            "orphan",
            integrity.check_foreign_keys,
            1,
        ),
        (
            "booking",
            [booking("N1", 2, 2, 101)],
            "invalid",
            integrity.check_predicates,
            1,
        ),
        (
            "booking",
            [
                booking(f"N{day}", october_date(day), october_date(day + 2), 302)
                for day in (1, 3, 5)
            ],
            "admitted room_taken admitted",
            scheduling.room_conflicts,
            2,
        ),
        (
            "booking",
            [booking("N1", 19, 20, 201), booking("N1", 19, 20, 202)],
            "room_taken admitted",
            integrity.check_unique,
            1,
        ),
        ("parking", [parking(7, "B4")], "spot_taken", scheduling.parking_conflicts, 1),
        ("parking", [parking(4, "B1")], "spot_taken", scheduling.parking_conflicts, 1),
        ("parking", [parking(9, "B1", None)], "invalid", integrity.check_not_null, 1),
        (
            "dining",
            [dining(18, "19:00", 1)],
            "table_taken",
            scheduling.table_conflicts,
            1,
        ),
        (
            "dining",
            [dining(18, "17:30", 1)],
            "table_taken",
            scheduling.table_conflicts,
            1,
        ),
        ("dining", [dining(18, "17:29", 1)], "admitted", scheduling.table_conflicts, 0),
        (
            "dining",
            [dining(18, "20:30", 1)],
            "duplicate",
            scheduling.table_conflicts,
            0,
        ),
        (
            "dining",
            [dining(18, "23:30", 9), dining(19, "0:30", 9)],
            "admitted admitted",
            scheduling.table_conflicts,
            0,
        ),
        (
            "reception_shift",
            [make_reception_shift(8, "Pomeriggio", 8, "E1")],
            "second_shift",
            scheduling.double_shifts,
            1,
        ),
        (
            "reception_shift",
            [make_reception_shift(8, "Sera", 8, "E9")],
            "admitted",
            scheduling.double_shifts,
            0,
        ),
        (
            "reception_shift",
            [make_reception_shift(8, "sera", 8, "E9")],
            "invalid",
            integrity.check_domain,
            1,
        ),
        (
            "cleaning_shift",
            [
                make_cleaning_shift(20, room_no, "E5")
                for room_no in (101, 102, 103, 201, 202, 203, 301)
            ]
            + [make_cleaning_shift(20, 301, "E6")],
            "admitted " * 6 + "overload admitted",
            scheduling.cleaning_overload,
            1,
        ),
    ],
)
def test_admission_and_audit_agree_on_boundary_cases(
    hotel, hotel_with, table, rows, outcomes, audit, findings
):
    data = hotel_with(
        **{table: [{"seq": 100 + index, **row} for index, row in enumerate(rows)]}
    )
    outcomes_df = admit_batch(
        data.source[table].where("seq >= 100"),
        TABLES[table],
        hotel.source,
        hotel.source[table],
    )
    assert [row.outcome for row in sorted(outcomes_df.collect())] == outcomes.split()
    assert data.run(audit).count() == findings


def test_compat_parking_conflicts_misses_nested_stay(hotel_with):
    data = hotel_with(parking=[parking(7, "B4"), parking(4, "B1")])
    enclosing = (PROPERTY_ID, 7, "B1", "B4", False)
    enclosed = (PROPERTY_ID, 4, "B4", "B1", True)
    assert_same_rows(data.run(scheduling.parking_conflicts), [enclosing, enclosed])
    assert_same_rows(data.run(scheduling.parking_conflicts, compat=True), [enclosing])


def test_best_discount_selects_largest_and_prefers_promotion_on_tie(hotel_with):
    data = hotel_with(
        booking=[
            booking(f"N{code}", 1, 2, 101, 1, code, MIDSUMMER) for code in ("C2", "C3")
        ]
    )
    discounts_df = data.run(billing.best_discount).where("booking_id LIKE 'N%'")
    assert_same_rows(
        discounts_df,
        [(PROPERTY_ID, "NC2", 5, "promotion"), (PROPERTY_ID, "NC3", 10, "offer")],
    )


def test_period_revenue_excludes_stay_spanning_year_boundary(hotel_with):
    folio = load_clean_folio(
        hotel_with(
            booking=[booking("N1", date(2018, 12, 30), date(2019, 1, 2), 101)]
        ).source
    )
    for year, revenue in ((2018, Decimal("5213.88")), (2019, None)):
        period = Period(date(year, 1, 1), date(year, 12, 31))
        assert tuples(report_operators.period_revenue(folio, period, by=())) == [
            (revenue,)
        ]


@pytest.mark.parametrize(("compat", "extras"), [(False, 110), (True, 140)])
def test_rate_change_posts_delta_or_full_charge_in_compat_mode(
    hotel_with, tmp_path, compat, extras
):
    change = amendment(
        "parking",
        "set",
        {"spot_no": 7, "booking_id": "B1"},
        {"daily_rate": Decimal(35)},
    )
    data = hotel_with(amendment=[change])
    assert tuples(data.run(amendments.post_bill_changes, str(tmp_path), compat)) == [
        (PROPERTY_ID, "B1", 1, 5, 35)
    ]
    stored_df = OutputFolder(data.spark, str(tmp_path)).latest("extras")
    assert tuples(stored_df.where("booking_id = 'B1'"), "extras") == [(extras,)]


def test_payroll_reset_restarts_pay_from_zero(hotel_with):
    data = hotel_with(
        reception_shift=[
            {
                **make_reception_shift(9, "Notte", 10, "E1"),
                "entered_at": datetime(2018, 10, 1),
            }
        ]
    )
    balances = {
        row.employee_id: (row.paid_out, row.salary)
        for row in data.run(staffing.payroll_reset).collect()
    }
    assert (balances["E1"], balances["E2"], balances["E9"]) == (
        (120, 60),
        (0, 5500),
        (48, 0),
    )
    assert tuples(
        data.run(staffing.reception_pay, after_seq=6).where("shifts > 0")
    ) == [("E1", 1, 60)]


def test_employee_rekey_cascades_to_all_referencing_rows(hotel_with):
    data = hotel_with(
        amendment=[
            amendment("staff", "rekey", {"employee_id": "E9"}, {"employee_id": "E90"})
        ]
    )
    expected = [
        ("staff", "E9/employee", "employee_id"),
        ("staff", "E9/receptionist", "employee_id"),
        ("reception_shift", "6", "employee_id"),
        ("reception_shift", "2", "substitute_id"),
    ]
    assert_same_rows(
        data.run(amendments.cascade_rekey_staff),
        [(*cell, "E9", "E90") for cell in expected],
    )


def test_only_unreferenced_parent_rows_can_be_deleted(hotel_with):
    requests = [
        amendment("client", "delete", {"client_id": client_id})
        for client_id in ("C1", "C6", "C7")
    ]
    data = hotel_with(
        client=[{"client_id": "C6", "first_name": "Kim", "last_name": "Zane"}],
        amendment=requests,
    )
    expected = [
        (1, "client", "blocked", 3),
        (2, "client", "deleted", 0),
        (3, "client", "no_target", 0),
    ]
    assert_same_rows(data.run(amendments.delete_unreferenced), expected)
