"""Test data for one small hotel in September 2018 that passes every rule. All names and IDs are fictional."""

from datetime import date, datetime
from decimal import Decimal

PROPERTY_ID = 1
CHRISTMAS = date(2018, 12, 24)
MIDSUMMER = date(2018, 8, 8)


def september(day: int | date) -> date:
    return day if isinstance(day, date) else date(2018, 9, day)


def booking(
    booking_id, start, end, room_no, guests=1, client_id="C1", promo_date=None
) -> dict:
    stay = {
        "start_date": september(start),
        "end_date": september(end),
        "room_no": room_no,
        "guests": guests,
    }
    return {
        "booking_id": booking_id,
        **stay,
        "total": Decimal(0),
        "promo_date": promo_date,
        "client_id": client_id,
    }


def parking(spot_no, booking_id, daily_rate=20) -> dict:
    return {
        "spot_no": spot_no,
        "booking_id": booking_id,
        "daily_rate": daily_rate and Decimal(daily_rate),
    }


def dining(day, time_of_day, table_no, seats=2, price=20, booking_id="B1") -> dict:
    hours, minutes = map(int, time_of_day.split(":"))
    reservation = {
        "dining_date": september(day),
        "time_s": hours * 3600 + minutes * 60,
        "table_no": table_no,
    }
    return {
        **reservation,
        "seats": seats,
        "price_per_seat": Decimal(price),
        "booking_id": booking_id,
    }


def make_reception_shift(day, slot, rate, employee_id, substitute_id=None) -> dict:
    staff_ids = {"employee_id": employee_id, "substitute_id": substitute_id}
    return {
        "shift_date": september(day),
        "slot": slot,
        "rate": Decimal(rate),
        **staff_ids,
    }


def make_cleaning_shift(day, room_no, employee_id, substitute_id=None) -> dict:
    rate = Decimal({1: "6.50", 2: "8.00", 3: "9.50"}[room_no // 100])
    staff_ids = {"employee_id": employee_id, "substitute_id": substitute_id}
    return {"shift_date": september(day), "room_no": room_no, "rate": rate, **staff_ids}


def amendment(table_name, op, target, patch=None) -> dict:
    return {"table_name": table_name, "op": op, "target": target, "patch": patch}


def text_row(table_name, *fields) -> dict:
    return {"table_name": table_name, "fields": list(fields)}


_PEOPLE = {
    "manager": ["E2 Gus Bell"],
    "cleaner": ["E3 Meg Gray", "E5 Gia Ash", "E6 Max Alder"],
    "receptionist": [
        "E1 Mat Park",
        "E4 Ray Marsh",
        "E7 Amy Mace",
        "E8 Sue Moor",
        "E9 Al Tate",
    ],
}

_CLIENTS = [
    ("C1", "Mia", "Stone", None),
    ("C2", "Sam", "Lane", "D1"),
    ("C3", "Fay", "Oak", "D2"),
    ("C4", "Sam", "Dale", None),
    ("C5", "Gil", "Cole", None),
]

# Room number, beds, nightly rate and deposit.
_ROOMS = [
    (101, 3, "37.50", 0),
    (102, 4, "55", 0),
    (103, 2, "30", 0),
    (201, 4, "63.50", 50),
    (202, 2, "45", 50),
    (203, 4, "70", 50),
    (301, 5, "120", 100),
    (302, 3, "95.50", 100),
    (303, 4, "250", 150),
]

_REQUESTS = {
    "booking": [
        booking("B1", 17, 18, 101, 3, "C1", MIDSUMMER),
        booking("B2", 20, 25, 303, 3, "C2", CHRISTMAS),
        booking("B3", 1, 7, 202, 2, "C3"),
        booking("B4", 16, 21, 201, 3, "C4"),
        booking("B5", 4, 6, 203, 4, "C5"),
        booking("B6", 7, 13, 303, 3, "C1"),
        booking("B7", 27, 30, 102, 4, "C4", CHRISTMAS),
        booking("B8", 14, 19, 301, 5, "C1"),
    ],
    "parking": [
        parking(7, "B1", 30),
        parking(3, "B2", 20),
        parking(4, "B4", 27),
        parking(1, "B6", 15),
    ],
    "dining": [
        dining(17, "13:00", 6, 3, 25, "B1"),
        dining(22, "20:30", 7, 3, 30, "B2"),
        dining(2, "13:00", 4, 2, 25, "B3"),
        dining(18, "20:30", 1, 3, 35, "B4"),
        dining(20, "21:30", 3, 3, 40, "B4"),
        dining(5, "13:30", 2, 4, 20, "B5"),
        dining(28, "20:30", 4, 4, 25, "B7"),
        dining(18, "21:00", 5, 5, 40, "B8"),
    ],
    "reception_shift": [
        make_reception_shift(7, "Notte", 10, "E1"),
        make_reception_shift(8, "Mattino", 9, "E4", "E9"),
        make_reception_shift(7, "Mattino", 9, "E7"),
        make_reception_shift(7, "Sera", 9, "E8"),
        make_reception_shift(8, "Notte", 10, "E1"),
        make_reception_shift(7, "Pomeriggio", 8, "E9"),
    ],
    "cleaning_shift": [
        make_cleaning_shift(17, 101, "E3", "E5"),
        make_cleaning_shift(17, 303, "E3"),
        *(
            make_cleaning_shift(19, room_no, "E3")
            for room_no in (101, 102, 103, 201, 202, 203)
        ),
        make_cleaning_shift(18, 202, "E5", "E6"),
        make_cleaning_shift(19, 302, "E5"),
        make_cleaning_shift(18, 303, "E6"),
        make_cleaning_shift(19, 303, "E6"),
        make_cleaning_shift(19, 301, "E6"),
    ],
    "intake": [],
    "amendment": [],
}


def make_staff_rows(employee: str, role: str, manager_id: str = "E2") -> list[dict]:
    """Build the base employee row and the role row from a space-separated ID, first name and last name."""
    base_fields = dict(
        zip(("employee_id", "first_name", "last_name"), employee.split())
    )
    role_fields = (
        {"salary": Decimal(5500)}
        if role == "manager"
        else {"salary": Decimal(0), "manager_id": manager_id}
    )
    return [
        {**base_fields, "role": "employee"},
        {**base_fields, "role": role, **role_fields},
    ]


def make_small_hotel(**extra_rows: list[dict]) -> dict[str, list[dict]]:
    """Build the hotel's tables, appending ``extra_rows`` after the base rows in arrival order."""
    tables = {
        "staff": [
            row
            for role, employees in _PEOPLE.items()
            for employee in employees
            for row in make_staff_rows(employee, role)
        ],
        "discount": [{"offer_code": "D1", "pct": 5}, {"offer_code": "D2", "pct": 10}],
        "client": [
            dict(zip(("client_id", "first_name", "last_name", "offer_code"), row))
            for row in _CLIENTS
        ],
        "room": [
            {
                "room_no": room_no,
                "beds": beds,
                "nightly_rate": Decimal(rate),
                "deposit": deposit,
            }
            for room_no, beds, rate, deposit in _ROOMS
        ],
        "promotion": [
            {"promo_date": CHRISTMAS, "pct": 15, "title": "Christmas"},
            {"promo_date": MIDSUMMER, "pct": 5, "title": "Midsummer"},
        ],
        **_REQUESTS,
    }
    metadata = {"entered_at": datetime(2018, 9, 1), "property_id": PROPERTY_ID}
    return {
        name: [
            {"seq": seq, **metadata, **row}
            for seq, row in enumerate(rows + extra_rows.get(name, []), start=1)
        ]
        for name, rows in tables.items()
    }
