"""Synthetic test data for a small hotel chain in which nearly every request conflicts with another.

Keys are drawn from small pools, each skewed toward one hot key. Any column may contain a null, an
unknown ID or an out-of-range value. The raw intake rows are deliberately corrupted.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from innledger.policy import RECEPTION_SLOTS, STAFF_ROLES
from innledger.schema import REQUEST_TABLES, TABLES

_FIRST_DAY = date(2018, 8, 25)
_EMPLOYEE_IDS = [f"E{number}" for number in range(14)] + ["É1", "e1", "E1 "]
_CLIENT_IDS = [f"C{number}" for number in range(30)] + ["", "c1", "Ｃ1", "𝐂1"]
_OFFER_CODES = [f"D{number}" for number in range(24)]
_NAMES = ["Ann", "ann", "Ann ", "Zoë", "Zoë", ""]
_PATCH_COLUMNS = (
    "first_name",
    "last_name",
    "salary",
    "nightly_rate",
    "daily_rate",
    "seats",
    "price_per_seat",
    "rate",
)

_MALFORMED_VALUES = [
    "",
    " ",
    "two",
    "12,50",
    "1e2",
    ".5",
    "5.",
    "+-3",
    "３",
    "4\n",
    "\t4",
    "32768",
    "-32769",
    "9" * 60,
    "999.995",
    "99.995",
    "-0.004",
    "12.505",
    "0" * 50 + "7",
    "1." + "4" * 50,
    "31-Feb-2018",
    "0-Sep-2018",
    "7-Set-2018",
    "7-Sept-2018",
    "7-Sep-18",
    "2018-09-07",
    "29-feb-2020",
    "1-Jan-0000",
    "24:00",
    "8:60",
    "8:5",
    "08:30:00",
    "0:00",
    "𝐂" * 8,
    "x" * 3000,
    None,
]


def generate_hotel_chain(seed: int) -> dict[str, list[dict]]:
    return _HotelChainGenerator(seed).tables()


class _HotelChainGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        role_probs = {
            "employee": 0.92,
            "manager": 0.85,
            "cleaner": 0.85,
            "receptionist": 0.85,
            "Cleaner": 0.1,
        }
        staff_keys = [
            (code, role)
            for code in _EMPLOYEE_IDS[1:]
            for role, prob in role_probs.items()
            if self.chance(prob)
        ]
        room_keys = [
            (property_id, room_no) for property_id in (1, 2, 4) for room_no in range(11)
        ]
        keys_by_table = {
            "staff": staff_keys,
            "discount": [(code,) for code in _OFFER_CODES[:-2]],
            "client": [(code,) for code in _CLIENT_IDS if code != "C29"],
            "room": room_keys,
            "promotion": [(_FIRST_DAY + timedelta(days),) for days in range(7)],
        }
        tables = {
            name: [self.master_row(name, key) for key in keys]
            for name, keys in keys_by_table.items()
        }
        # Always include the hot-key employee in every role so that their shifts reach the daily limits.
        hot_key_fields = {"salary": Decimal(100), "manager_id": _EMPLOYEE_IDS[0]}
        tables["staff"] += [
            self.master_row("staff", (_EMPLOYEE_IDS[0], role)) | hot_key_fields
            for role in STAFF_ROLES
        ]
        for table in REQUEST_TABLES:
            tables[table.name] = self.arrivals(
                [self.with_nulls(self.row(table.name)) for _ in range(500)]
            )
        tables["intake"] = self.redelivered(
            self.arrivals([self.text_row() for _ in range(900)])
        )
        tables["amendment"] = self.redelivered(
            self.arrivals([self.amendment(tables) for _ in range(1800)])
        )
        return tables

    def chance(self, prob: float) -> bool:
        return self.random.random() < prob

    def hot(self, pool):
        return pool[0] if self.chance(1 / 3) else self.random.choice(pool)

    def mostly(self, default, *edge_cases):
        return self.random.choice(edge_cases) if self.chance(0.06) else default

    def amount(self, upper_bound: int) -> Decimal:
        return (
            Decimal(self.mostly(self.random.randrange(upper_bound * 100), 0, -50)) / 100
        )

    def row(self, table_name: str) -> dict:
        choice = self.random.choice
        randint = self.random.randint
        start_date = _FIRST_DAY + timedelta(self.mostly(randint(0, 60), 128, -238))
        event_date = _FIRST_DAY + timedelta(
            self.hot(range(6, 9 if table_name == "cleaning_shift" else 30))
        )
        return {
            "property_id": choice([1, 1, 1, 1, 2, 2, 3]),
            "employee_id": (
                _EMPLOYEE_IDS[0]
                if table_name == "cleaning_shift" and self.chance(0.6)
                else self.hot(_EMPLOYEE_IDS)
            ),
            "substitute_id": choice(_EMPLOYEE_IDS) if self.chance(0.05) else None,
            "manager_id": self.hot(_EMPLOYEE_IDS),
            "role": choice(
                ["employee", "manager", "cleaner", "receptionist", "Cleaner"]
            ),
            "first_name": choice(_NAMES),
            "last_name": choice(_NAMES),
            "salary": self.mostly(self.amount(2000), None, Decimal("999999.50")),
            "offer_code": self.hot(_OFFER_CODES) if self.chance(0.35) else None,
            "description": None,
            "title": choice(_NAMES),
            "pct": self.mostly(choice([5, 10, 15, 33, 99]), 0, 100),
            "client_id": self.hot(_CLIENT_IDS),
            "promo_date": (
                _FIRST_DAY + timedelta(randint(0, 7)) if self.chance(0.4) else None
            ),
            "room_no": self.mostly(self.hot(range(1, 11)), 0, 12),
            "beds": self.mostly(randint(2, 4), 0),
            "nightly_rate": self.mostly(
                choice([Decimal("37.50"), self.amount(400)]), Decimal("9999.99")
            ),
            "deposit": self.mostly(50, 1000, 1001),
            "booking_id": f"B{randint(0, 150) if self.chance(0.85) else 0}",
            "start_date": start_date,
            "end_date": start_date
            + timedelta(self.mostly(randint(1, 4), 0, -1, 25, 400)),
            "guests": self.mostly(randint(1, 3), 0, 9),
            "total": self.mostly(Decimal(0), Decimal(-1), Decimal(5)),
            "spot_no": self.mostly(self.hot(range(1, 9)), 0),
            "daily_rate": self.amount(40),
            "dining_date": event_date,
            "time_s": randint(0, 15) * 5400 + choice([0, 0, 0, 1, 60]),
            "table_no": self.hot(range(-1, 2)),
            "seats": self.mostly(randint(1, 6), 0),
            "price_per_seat": self.amount(60),
            "shift_date": event_date,
            "slot": self.mostly(choice(RECEPTION_SLOTS), "sera", "Sera ", ""),
            "rate": self.amount(15),
        }

    def master_row(self, table_name: str, key: tuple) -> dict:
        return self.row(table_name) | dict(zip(TABLES[table_name].key, key))

    def with_nulls(self, row: dict) -> dict:
        return {
            column: None if column != "property_id" and self.chance(0.01) else value
            for column, value in row.items()
        }

    def arrivals(self, rows: list[dict]) -> list[dict]:
        """Assign each row a random ``seq`` and ``entered_at``, independent of each other and of file order."""
        seqs = self.random.sample(range(-len(rows), 5 * len(rows)), len(rows))
        timestamps = [
            datetime(2018, 10, 1) + timedelta(hours=self.random.randint(-40, 40) * 21)
            for _ in rows
        ]
        return [
            {**row, "seq": seq * 10**9, "entered_at": ts}
            for row, seq, ts in zip(rows, seqs, timestamps)
        ]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        return rows + [self.hot(rows) for _ in range(len(rows) // 5)]

    def text_row(self) -> dict:
        table_name = self.random.choice([*TABLES, *["booking", "client"] * 5, "dining"])
        row = self.row(table_name)
        if table_name == "client":
            row |= {
                "client_id": f"C{self.random.randint(25, 70)}",
                "offer_code": self.random.choice([*_OFFER_CODES, None]),
            }
        fields = [
            self.as_text(field.type, row[field.name])
            for field in TABLES[table_name].fields
        ]
        fields = self.mostly(fields, None, [], fields[:-1], fields + ["surplus"])
        return row | {
            "table_name": self.mostly(table_name, None, table_name.upper()),
            "fields": fields,
        }

    def as_text(self, field_type: str, value) -> str | None:
        if self.chance(0.06):
            return self.random.choice(_MALFORMED_VALUES)
        if value is None:
            return None
        if field_type == "date":
            value = self.mostly(
                f"{value.day}-{value:%b-%Y}", f"{value:%d-%b-%Y}".upper()
            )
        elif field_type == "time":
            value = f"{value // 3600}:{value // 60 % 60:02d}"
        return self.mostly(str(value), f"{value}  ", f" {value}")

    def amendment(self, tables: dict[str, list[dict]]) -> dict:
        table_name = self.random.choice([*TABLES, "booking", "booking", "client"])
        target = self.with_nulls(
            self.mostly(self.hot(tables[table_name][:120]), self.row(table_name))
        )
        new_values = self.row(table_name)
        op = self.random.choice(
            ["set"] * 8 + ["delete", "add", "add", "rekey", "rekey"]
        )
        if op == "rekey" or table_name == "client" and self.chance(0.5):
            randint = self.random.randint
            new_values |= {
                "employee_id": f"E{randint(10, 20)}",
                "client_id": f"C{randint(22, 38)}",
                "room_no": randint(8, 16),
            }
            new_values |= {
                "offer_code": f"D{randint(18, 30)}",
                "promo_date": _FIRST_DAY + timedelta(randint(5, 10)),
            }
            target |= {"client_id": f"C{randint(22, 38)}"}
            op = self.random.choice(["rekey", "rekey", op])
        patch_prob = 0.95 if op == "rekey" else 0.5
        patch = {
            column: value
            for column, value in new_values.items()
            if self.chance(0.7 if column in _PATCH_COLUMNS else patch_prob)
        }
        change = {
            "table_name": table_name,
            "op": op,
            "target": target,
            "patch": self.mostly(patch, None, {}),
        }
        return {"property_id": self.mostly(target["property_id"], None), **change}
