"""Check jobs against hand-calculated results for the small hotel, so no job is validated only by its own SQL.

The hotel's eight bills are 140.63, 1252.50, 293.00, 677.50, 220.00, 1590.00, 240.25 and 800.00.
"""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from innledger import cli
from tests.support.datasets import assert_same_rows
from tests.support.small_hotel import (
    CHRISTMAS,
    MIDSUMMER,
    amendment,
    booking,
    parking,
    make_staff_rows,
)
from tests.support.small_hotel import september as day

AUGUST_20 = datetime(2018, 8, 20)
AUGUST_25 = datetime(2018, 8, 25)
SEPTEMBER_5 = datetime(2018, 9, 5)


def new_rate(room_no, rate, entered_at=AUGUST_20):
    return {
        **amendment(
            "room", "set", {"room_no": room_no}, {"nightly_rate": Decimal(rate)}
        ),
        "entered_at": entered_at,
    }


def make_bonus_amendment(employee_id, role, amount):
    return amendment(
        "staff",
        "add",
        {"employee_id": employee_id, "role": role},
        {"salary": Decimal(amount)},
    )


def move(booking_id, **updates):
    return amendment("booking", "set", {"booking_id": booking_id}, updates)


MORE_ROWS = {
    "amended": {
        "amendment": [
            *(
                new_rate(101, 40),
                new_rate(101, 45, SEPTEMBER_5),
                new_rate(101, 42, AUGUST_25),
            ),
            *(new_rate(101, -1), new_rate(999, 10)),
            *(
                make_bonus_amendment("E1", "receptionist", 10),
                make_bonus_amendment("E1", "receptionist", 10),
                make_bonus_amendment("E2", "manager", -500),
            ),
            {**make_bonus_amendment("E1", "receptionist", 10), "seq": 7},
            amendment(
                "reception_shift",
                "set",
                {"shift_date": day(7), "slot": "Notte"},
                {"employee_id": "E4"},
            ),
            amendment(
                "cleaning_shift", "delete", {"shift_date": day(18), "room_no": 202}
            ),
        ]
    },
    "clashing": {
        "booking": [
            booking("N1", 18, 20, 101, 3),
            booking("N2", 20, 22, 101, 2, "C5"),
            booking("N3", 21, 23, 103, 1, "C3"),
        ],
        "parking": [parking(3, "N3")],
    },
    "moved": {
        "parking": [parking(3, "B6", 10)],
        "amendment": [
            move("B6", room_no=103, start_date=day(18), end_date=day(20)),
            *(move("B1", room_no=n) for n in (302, 101)),
        ],
    },
    "later": {
        "booking": [
            booking("N1", date(2018, 11, 30), date(2018, 12, 3), 101, 1, "C2"),
            *(
                booking(f"N{room}", date(2018, 11, 5), date(2018, 11, 6), room, 1, "C6")
                for room in (102, 103)
            ),
        ],
        "client": [{"client_id": "C6", "first_name": "Kim", "last_name": "Zane"}],
    },
    "flawed": {
        "staff": make_staff_rows("E10 Kim Zane", "cleaner", manager_id="nobody"),
        "discount": [{"offer_code": "D3", "pct": 100}],
        "client": [
            {
                "client_id": f"C{n + 5}",
                "first_name": "A",
                "last_name": "B",
                "offer_code": f"D{n}",
            }
            for n in (1, 3)
        ],
        "booking": [booking("N1", date(2019, 1, 1), date(2020, 2, 5), 303)],
    },
}

# Dataset variant -> job name -> (filter applied to the result, expected rows).
EXAMPLES = {
    "amended": {
        "load_table_profile": (
            "column_name = 'offer_code'",
            [("client", "offer_code", 5, 3, 2), ("discount", "offer_code", 2, 0, 2)],
        ),
        "update_room_rates": (
            "room_no < 103",
            [(1, 101, 3, 42, 0, 3), (1, 102, 4, 55, 0, None)],
        ),
        "stream_room_rates": (
            "room_no < 103 OR room_no > 303",
            [(1, 101, 42, 3), (1, 102, 55, None)],
        ),
        "room_rate_history": (
            "room_no = 101",
            [
                (1, 101, 1, 37.5, None, AUGUST_20),
                (1, 101, 2, 40, AUGUST_20, AUGUST_25),
                (1, 101, 3, 42, AUGUST_25, SEPTEMBER_5),
                (1, 101, 4, 45, SEPTEMBER_5, None),
            ],
        ),
        "price_at_entry": (
            "booking_id < 'B3'",
            [(1, "B1", 42, 45, 3), (1, "B2", 250, 250, 0)],
        ),
        "adjust_salaries": (
            "employee_id < 'E4'",
            [
                ("E1", "receptionist", 2, 20),
                ("E2", "manager", 1, 5000),
                ("E3", "cleaner", 0, 0),
            ],
        ),
        "post_pay_changes": (
            "true",
            [
                ("E1", "receptionist", -60, 0),
                ("E4", "receptionist", 60, 60),
                ("E5", "cleaner", -8, 0),
            ],
        ),
        "room_availability": (
            "room_no = 303",
            [
                (1, 303, date(2018, 1, 1), day(6), 248),
                (1, 303, day(14), day(19), 5),
                (1, 303, day(26), date(2018, 12, 31), 96),
            ],
        ),
        "folio_ledger": (
            "booking_id = 'B4'",
            [
                (1, "B4", 1, "room", 4, 317.5, 317.5),
                (1, "B4", 2, "parking", 3, 135, 452.5),
                (1, "B4", 3, "dining", 4, 105, 557.5),
                (1, "B4", 4, "dining", 5, 120, 677.5),
            ],
        ),
        "team_payroll": ("true", [("E2", 5500, 3, 5, 435.5)]),
        "substitute_balance": (
            "true",
            [("E4", "receptionist", 1, 0, -54), ("E9", "receptionist", 0, 1, 54)]
            + [
                ("E3", "cleaner", 1, 0, -6.5),
                ("E5", "cleaner", 1, 1, -1.5),
                ("E6", "cleaner", 0, 1, 8),
            ],
        ),
        "cover_pools": (
            "true",
            [
                ("E3", "E3", 3),
                ("E5", "E3", 3),
                ("E6", "E3", 3),
                ("E4", "E4", 2),
                ("E9", "E4", 2),
            ],
        ),
        "reception_gaps": ("true", [(1, day(8), "Pomeriggio", 12)]),
        "top_clients": (
            "place < 4",
            [
                (1, 1, "C1", 3, Decimal("2530.63")),
                (1, 2, "C2", 1, 1252.5),
                (1, 3, "C4", 2, 917.75),
            ],
        ),
        "promotion_cost": (
            "true",
            [
                (CHRISTMAS, 2, 1415, 2, 125 + 24.75),
                (MIDSUMMER, 1, 37.5, 1, Decimal("1.87")),
            ],
        ),
        "monthly_margin": (
            "true",
            [
                (*level, Decimal("5213.88"), 435.5, Decimal("4778.38"))
                for level in (
                    ("month", 1, day(1)),
                    ("property", 1, None),
                    ("chain", None, None),
                )
            ],
        ),
        "nightly_occupancy": (
            "day(night) IN (13, 17)",
            [(1, day(17), 3, 11, 150, 1 / 3)],
        ),
        "client_peak_rooms": ("true", [("C1", 2, day(17))]),
        "stream_bill_balances": (
            "booking_id IN ('B3', 'B4', 'B6')",
            [(1, "B3", 1, 50), (1, "B4", 3, 360), (1, "B6", 1, 90)],
        ),
        "stream_pay_balances": (
            "employee_id < 'E4'",
            [("E1", "receptionist", 2, 120), ("E3", "cleaner", 8, 59.5)],
        ),
        "stream_parking_pricing": (
            "spot_no > 3",
            [(1, 1, 7, "B1", 30), (3, 1, 4, "B4", 135)],
        ),
        "stream_booking_pace": (
            "day(window_start) < 27",
            [(1, date(2018, 8, 26), 8, 33, 27), (1, day(1), 8, 33, 27)],
        ),
    },
    "clashing": {
        "conflict_clusters": (
            "true",
            [
                (1, "B1", 1, 3),
                (1, "N1", 1, 3),
                (1, "N2", 1, 3),
                (1, "B2", 2, 2),
                (1, "N3", 2, 2),
            ],
        ),
        "suggest_other_room": ("true", [(1, "N1", 102, 55), (1, "N2", 202, 45)]),
        "suggest_other_dates": (
            "true",
            [(1, "N1", day(23), day(25)), (1, "N2", day(21), day(23))],
        ),
        "loyalty_offers": ("true", [("C1", 4, 4, 10, 0)]),
        "uncleaned_turnovers": (
            "true",
            [
                (1, "N1", 101, day(18), day(18), day(17)),
                (1, "N2", 101, day(20), day(20), day(19)),
            ],
        ),
    },
    # B6 gains two nights at a room rate of 30, with parking rates of 15 and 10. B1's room change was reverted.
    "moved": {"audit_moved_stays": ("true", [(1, "B6", 1, 1, 1590 + 60, 110)])},
    "later": {
        # The three nights from 30 November cost 106.88, of which 35.63 is allocated to the first night.
        "earned_room_revenue": (
            "month > '2018-09-01'",
            [
                (1, date(2018, 10, 1), 0, 279, 0, None, 0),
                (
                    1,
                    date(2018, 11, 1),
                    3,
                    270,
                    Decimal("120.63"),
                    12063 / 300,
                    12063 / 27000,
                ),
                (1, date(2018, 12, 1), 2, 279, 71.25, 35.625, 7125 / 27900),
            ],
        ),
        "client_retention": (
            "true",
            [
                (day(1), 0, 5, 5, 2),
                (day(1), 1, 5, 0, 2),
                (day(1), 2, 5, 1, 3),
                (date(2018, 11, 1), 0, 1, 1, 0),
            ],
        ),
    },
    "flawed": {
        "load_master_data": (
            "outcome != 'stored'",
            [("staff", "E10/cleaner", "orphan"), ("discount", "D3", "invalid")]
            + [("client", "C6", "offer_taken"), ("client", "C8", "orphan")],
        ),
        # 400 nights at a rate of 250 exceed the balance limit by one cent.
        "check_balance_limits": (
            "kind = 'bill'",
            [
                ("bill", "1/N1", 100000, Decimal("-0.01")),
                ("bill", "1/B6", 1590, Decimal("98409.99")),
            ],
        ),
    },
}


def filtered(job, condition, spark, data_dir):
    return job(spark, data_dir).where(condition)


@pytest.fixture(scope="module")
def results(hotel_with):
    return {
        variant: hotel_with(**MORE_ROWS[variant]).collect_all(
            {
                name: partial(filtered, cli.discover_jobs()[name], condition)
                for name, (condition, _) in examples.items()
            }
        )
        for variant, examples in EXAMPLES.items()
    }


@pytest.mark.parametrize(
    ("variant", "name"),
    [(variant, name) for variant in EXAMPLES for name in EXAMPLES[variant]],
)
def test_job_output_matches_hand_calculated_rows(results, variant, name):
    assert_same_rows(results[variant][name].result()[1], EXAMPLES[variant][name][1])
