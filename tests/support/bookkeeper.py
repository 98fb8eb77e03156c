"""In-memory reference model of the stored database, applying the intake and amendment feeds row by row."""

from collections import Counter
from copy import copy
from functools import cache
from types import SimpleNamespace as Row

from innledger.schema import TABLES
from tests.support.clerk import (
    admitted,
    clerk_for,
    get_first_matching_outcome,
    meet,
    nights,
    get_staff_parent_keys,
)
from tests.support.datasets import Dataset

# Shift table -> (role, paid hours, daily limit, outcome when the limit is exceeded).
_SHIFT_RULES = {
    "reception_shift": ("receptionist", 6, 1, "second_shift"),
    "cleaning_shift": ("cleaner", 1, 6, "overload"),
}


def get_primary_key(table_name: str, row: Row) -> tuple:
    return tuple(getattr(row, column) for column in TABLES[table_name].key)


def get_parent_keys(table_name: str, row: Row) -> set[tuple]:
    """Return a (table, key) pair for each parent that the row references."""
    if table_name == "staff":
        return {("staff", key) for key in get_staff_parent_keys(row)}
    foreign_keys = set()
    if table_name == "client":
        foreign_keys = {("discount", (row.offer_code,))}
    if table_name == "booking":
        foreign_keys = {("promotion", (row.promo_date,)), ("client", (row.client_id,))}
    if table_name in ("parking", "dining"):
        foreign_keys = {("booking", (row.property_id, row.booking_id))}
    if table_name in _SHIFT_RULES:
        foreign_keys = {
            ("staff", (code, _SHIFT_RULES[table_name][0]))
            for code in (row.employee_id, row.substitute_id)
        }
    if table_name in ("booking", "cleaning_shift"):
        foreign_keys.add(("room", (row.property_id, row.room_no)))
    return {(parent, key) for parent, key in foreign_keys if None not in key}


@cache
def after_backlog(data: Dataset) -> "Bookkeeper":
    model = Bookkeeper(data)
    model.admit_intake()
    for row, change in model.changes("room", "set"):
        if row and change.patch.get("nightly_rate", -1) >= 0:
            row.nightly_rate = change.patch["nightly_rate"]
    model.amend_clients()
    model.amend_shifts()
    for row, change in model.changes("staff", "add"):
        if row and row.role != "employee":
            row.salary += change.patch.get("salary", 0)
    model.post_bill_changes()
    model.tables["booking"] = {
        get_primary_key("booking", row): row for row in model.clerk().move_bookings()[0]
    }
    model.delete_unreferenced()
    for table_name in ("staff", "room", "booking", "discount", "promotion"):
        model.rekey_at_once(table_name)
    for change in data.amendments("client", "rekey"):
        old_key = (change.target["client_id"],)
        new_key = ((change.patch or {}).get("client_id"),)
        if (
            old_key in model.tables["client"]
            and None not in new_key
            and new_key not in model.tables["client"]
        ):
            model.recode("client", {old_key: new_key[0]})
    return model


class Bookkeeper:
    """Database state initialized from the rows ``Clerk`` admits. ``tables`` indexes each table by primary key."""

    def __init__(self, data: Dataset):
        self.data, clerk = data, clerk_for(data)
        master_tables = (
            clerk.staff,
            clerk.offers,
            clerk.clients,
            clerk.rooms,
            clerk.promotions,
        )
        rows = {name: table.values() for name, table in zip(TABLES, master_tables)} | {
            "booking": clerk.bills
        }
        rows |= {
            name: admitted(getattr(clerk, name)) for name in TABLES if name not in rows
        }
        self.tables = {
            name: {get_primary_key(name, row): copy(row) for row in rows[name]}
            for name in TABLES
        }
        for key, shifts in clerk.shifts.items():
            self.tables["staff"][key].salary += sum(shift.amount for shift in shifts)

    def rows(self, table_name: str, columns: list[str]) -> list[tuple]:
        return [
            tuple(getattr(row, column) for column in columns)
            for row in self.tables[table_name].values()
        ]

    def clerk(self):
        """Return a ``Clerk`` backed by the current table state."""
        clerk = copy(clerk_for(self.data))
        table_names = ("discount", "client", "room", "promotion", "booking")
        clerk.offers, clerk.clients, clerk.rooms, clerk.promotions, clerk.stays = map(
            self.tables.get, table_names
        )
        return clerk

    def changes(self, table_name: str, *ops: str):
        """Yield (current target row, amendment) pairs in ``seq`` order, dropping nulls from each patch."""
        for change in sorted(
            (row for op in ops for row in self.data.amendments(table_name, op)),
            key=lambda row: row.seq,
        ):
            change.key = get_primary_key(
                table_name, Row(**change.target, property_id=change.property_id)
            )
            change.patch = {
                column: value
                for column, value in (change.patch or {}).items()
                if value is not None
            }
            yield self.tables[table_name].get(change.key), change

    def admit_intake(self) -> list[tuple]:
        results, clerk = [], self.clerk()
        last_seq = {
            table_name: max(
                (getattr(row, "seq", 0) for row in rows.values()), default=0
            )
            for table_name, rows in self.tables.items()
        }
        for row in self.data.typed_intake():
            table_name, seq, row.valid, row.amount, balance = (
                row.table_name,
                row.seq,
                True,
                None,
                None,
            )
            if row.outcome == "staged" and table_name == "booking":
                clerk.enter_bookings(
                    [row],
                    self._like(table_name, row, "room_no")
                    + self._like(table_name, row, "booking_id"),
                )
            elif row.outcome == "staged":
                row.outcome = self._outcome_of_new(table_name, row)
            if row.outcome == "admitted":
                self.tables[table_name][get_primary_key(table_name, row)] = row
                row.seq = last_seq[table_name] = last_seq[table_name] + 1
                if table_name == "booking":
                    balance = row.total = row.amount
                elif TABLES[table_name].is_request:
                    row.amount, balance = self._amount(table_name, row), self._post(
                        table_name, row, 1
                    )
            results.append((seq, table_name, row.outcome, row.amount, balance))
        return results

    def amend_clients(self) -> list[tuple]:
        results = []
        columns = ("first_name", "last_name", "offer_code")
        for row, change in self.changes("client", "set"):
            offer, clients = (
                change.patch.get("offer_code"),
                self.tables["client"].values(),
            )
            outcome = get_first_matching_outcome(
                no_target=lambda: not row,
                orphan=lambda: offer is not None
                and (offer,) not in self.tables["discount"],
                offer_taken=lambda: offer is not None
                and any(c.offer_code == offer and c is not row for c in clients),
                applied=lambda: True,
            )
            if outcome == "applied":
                vars(row).update(vars(_apply_patch(row, change, *columns)))
            results.append(
                (
                    change.seq,
                    *change.key,
                    outcome,
                    *(row and getattr(row, column) for column in columns),
                )
            )
        return results

    def amend_shifts(self) -> list[tuple]:
        results = []
        for table_name, (_, _, daily_limit, _) in _SHIFT_RULES.items():
            for row, change in self.changes(table_name, "set", "delete"):
                if not row:
                    results.append((change.seq, table_name, "no_target", None, None))
                    continue
                updated, salary = _apply_patch(
                    row, change, "rate", "employee_id"
                ), self._post(table_name, row, -1)
                del self.tables[table_name][change.key]
                outcome = get_first_matching_outcome(
                    deleted=lambda: change.op == "delete",
                    invalid=lambda: updated.rate < 0,
                    orphan=lambda: self._is_orphan(table_name, updated),
                    over_quota=lambda: len(
                        self._like(table_name, updated, "shift_date", "employee_id")
                    )
                    == daily_limit,
                    applied=lambda: True,
                )
                if outcome != "deleted":
                    row = self.tables[table_name][change.key] = (
                        updated if outcome == "applied" else row
                    )
                    salary = self._post(table_name, row, 1)
                results.append(
                    (change.seq, table_name, outcome, row.employee_id, salary)
                )
        return results

    def post_bill_changes(self) -> None:
        for name, minimums in (
            ("parking", {"daily_rate": 0}),
            ("dining", {"seats": 1, "price_per_seat": 0}),
        ):
            for row, change in self.changes(name, "set", "delete"):
                if row and (
                    change.op == "delete"
                    or all(
                        change.patch.get(c, bound) >= bound
                        for c, bound in minimums.items()
                    )
                ):
                    self._post(name, self.tables[name].pop(change.key), -1)
                    if change.op == "set":
                        self._post(
                            name,
                            self.tables[name].setdefault(
                                change.key, _apply_patch(row, change, *minimums)
                            ),
                            1,
                        )

    def delete_unreferenced(self) -> None:
        reference_counts = Counter(
            ref
            for name, rows in self.tables.items()
            for row in rows.values()
            for ref in get_parent_keys(name, row)
        )
        for name in ("staff", "discount", "client", "room", "promotion", "booking"):
            for row, change in self.changes(name, "delete"):
                if row and not reference_counts[name, change.key]:
                    del self.tables[name][change.key]

    def rekey_at_once(self, table_name: str) -> None:
        key_column = TABLES[table_name].code
        old_to_new = {}
        new_to_old = {}
        existing_keys = {
            _get_scoped_key(table_name, row, getattr(row, key_column))
            for row in self.tables[table_name].values()
        }
        for _, change in self.changes(table_name, "rekey"):
            old, new = (
                _get_scoped_key(table_name, change, code)
                for code in (change.target[key_column], change.patch.get(key_column))
            )
            if old in existing_keys and None not in new and new not in existing_keys:
                old_to_new.setdefault(old, new)
        for old, new in old_to_new.items():
            new_to_old.setdefault(new, old)
        self.recode(table_name, {old: new[-1] for new, old in new_to_old.items()})

    def recode(self, parent_table: str, new_codes: dict[tuple, object]) -> None:
        columns = (
            {"employee_id", "manager_id", "substitute_id"}
            if parent_table == "staff"
            else {TABLES[parent_table].code}
        )
        for name, table in TABLES.items():
            for column in columns.intersection(table.columns):
                for row in self.tables[name].values():
                    code = getattr(row, column)
                    setattr(
                        row,
                        column,
                        new_codes.get(_get_scoped_key(parent_table, row, code), code),
                    )
                if column in table.key:
                    self.tables[name] = {
                        get_primary_key(name, row): row
                        for row in self.tables[name].values()
                    }

    def _outcome_of_new(self, name: str, row: Row) -> str:
        def find_matches(*columns: str) -> list[Row]:
            return self._like(name, row, *columns)

        checks = {
            "duplicate": lambda: get_primary_key(name, row) in self.tables[name],
            "orphan": lambda: self._is_orphan(name, row),
        }
        if name == "client" and row.offer_code is not None:
            checks["offer_taken"] = lambda: any(
                c.offer_code == row.offer_code for c in self.tables[name].values()
            )
        elif name == "parking":
            checks["spot_taken"] = lambda: any(
                meet(self._stay(row), self._stay(other))
                for other in find_matches("spot_no")
            )
        elif name == "dining":
            reserved_times = [
                other.time_s for other in find_matches("dining_date", "table_no")
            ]
            checks["table_taken"] = lambda: any(
                abs(time - row.time_s) <= 10800 for time in reserved_times
            )
        elif name in _SHIFT_RULES:
            checks[_SHIFT_RULES[name][3]] = (
                lambda: len(find_matches("shift_date", "employee_id"))
                == _SHIFT_RULES[name][2]
            )
        return get_first_matching_outcome(**checks)

    def _like(self, table_name: str, row: Row, *columns: str) -> list[Row]:
        matches = self.tables[table_name].values()
        for column in (*columns, "property_id"):
            value = getattr(row, column)
            matches = [other for other in matches if getattr(other, column) == value]
        return matches

    def _is_orphan(self, table_name: str, row: Row) -> bool:
        return any(
            key not in self.tables[parent]
            for parent, key in get_parent_keys(table_name, row)
        )

    def _stay(self, row: Row) -> Row:
        return self.tables["booking"][row.property_id, row.booking_id]

    def _amount(self, table_name: str, row: Row):
        if table_name in _SHIFT_RULES:
            return row.rate * _SHIFT_RULES[table_name][1]
        return (
            row.daily_rate * nights(self._stay(row))
            if table_name == "parking"
            else row.seats * row.price_per_seat
        )

    def _post(self, table_name: str, row: Row, sign: int):
        """Add the row's signed amount to the related salary or booking total and return the new balance."""
        if table_name in _SHIFT_RULES:
            employee = self.tables["staff"][
                row.employee_id, _SHIFT_RULES[table_name][0]
            ]
            employee.salary += sign * self._amount(table_name, row)
            return employee.salary
        self._stay(row).total += sign * self._amount(table_name, row)
        return self._stay(row).total


def _apply_patch(row: Row, change: Row, *columns: str) -> Row:
    return Row(
        **vars(row)
        | {column: change.patch[column] for column in columns if column in change.patch}
    )


def _get_scoped_key(table_name: str, row: Row, code) -> tuple:
    return (row.property_id, code) if table_name in ("room", "booking") else (code,)
