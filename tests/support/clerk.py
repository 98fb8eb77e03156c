"""Brute-force reference implementation of the arrival-order rules, checking each row against all earlier rows."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from copy import copy
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from types import SimpleNamespace as Row

from tests.support.datasets import Dataset


def nights(stay: Row) -> int:
    return (stay.end_date - stay.start_date).days


def meet(one: Row, other: Row) -> bool:
    return one.start_date <= other.end_date and other.start_date <= one.end_date


def group_rows(rows: Iterable, *columns: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, column) for column in columns)].append(row)
    return groups


def get_staff_parent_keys(row: Row) -> set[tuple]:
    """Return the keys of the base employee row and manager row that a staff row references, if any."""
    employee_keys = {(row.employee_id, "employee")} if row.role != "employee" else set()
    return employee_keys | (
        {(row.manager_id, "manager")}
        if row.role in ("cleaner", "receptionist")
        else set()
    )


def admitted(rows: Iterable[Row]) -> list[Row]:
    return [row for row in rows if row.outcome == "admitted"]


def admit_in_arrival_order(
    rows: Iterable[Row],
    group_columns: tuple[str, ...],
    conflicts: Callable[[Row, Row], bool],
) -> list[Row]:
    """Set each row's ``blocked_by`` to the ``seq`` of the first conflicting accepted row in its group, or None."""
    rows = list(rows)
    for group in group_rows(rows, *group_columns).values():
        accepted = []
        for row in group:
            row.blocked_by = next(
                (other.seq for other in accepted if conflicts(row, other)), None
            )
            if row.blocked_by is None:
                accepted.append(row)
    return rows


def get_first_matching_outcome(**checks: Callable[[], object]) -> str:
    return next(
        (outcome for outcome, predicate in checks.items() if predicate()), "admitted"
    )


@cache
def clerk_for(data: Dataset) -> "Clerk":
    return Clerk(data)


class Clerk:
    """Row-by-row admission model that assigns an ``outcome`` and an ``amount`` to each request in a dataset."""

    def __init__(self, data: Dataset):
        self.data = data

        def index_valid_rows(table_name: str, *key_columns: str) -> dict[tuple, Row]:
            return {
                key: row
                for key, (row,) in group_rows(
                    data.rows(table_name), *key_columns
                ).items()
                if row.valid
            }

        self.offers = index_valid_rows("discount", "offer_code")
        self.rooms = index_valid_rows("room", "property_id", "room_no")
        self.promotions = index_valid_rows("promotion", "promo_date")
        self.staff, self.clients, available_offers = {}, {}, set(self.offers)
        for role in ("employee", "manager", "cleaner", "receptionist"):
            valid_staff = index_valid_rows("staff", "employee_id", "role").items()
            self.staff |= {
                key: row
                for key, row in valid_staff
                if row.role == role and get_staff_parent_keys(row) <= set(self.staff)
            }
        for key, row in sorted(index_valid_rows("client", "client_id").items()):
            if row.offer_code is None or (row.offer_code,) in available_offers:
                self.clients[key] = row
                available_offers.discard((row.offer_code,))

    @cached_property
    def booking(self) -> list[Row]:
        return self.enter_bookings(self.data.rows("booking"), [])

    @cached_property
    def stays(self) -> dict[tuple, Row]:
        return {
            (row.property_id, row.booking_id): row for row in admitted(self.booking)
        }

    def enter_bookings(self, rows: list[Row], existing: Iterable[Row]) -> list[Row]:
        by_id = group_rows(existing, "property_id", "booking_id")
        by_room = group_rows(existing, "property_id", "room_no")
        for row in rows:
            room, client = self.rooms.get(
                (row.property_id, row.room_no)
            ), self.clients.get((row.client_id,))
            promotion = self.promotions.get((row.promo_date,))
            same_id, same_room = (
                by_id[row.property_id, row.booking_id],
                by_room[row.property_id, row.room_no],
            )
            booked_ranges = [(other.start_date, other.end_date) for other in same_room]
            row.amount, row.outcome = None, get_first_matching_outcome(
                capacity=lambda: room and (row.guests or 0) > room.beds,
                invalid=lambda: not row.valid,
                duplicate=lambda: same_id
                or (row.start_date, row.end_date) in booked_ranges,
                orphan=lambda: not room
                or not client
                or row.promo_date
                and not promotion,
                room_taken=lambda: any(meet(row, other) for other in same_room),
            )
            if row.outcome == "admitted":
                pct = max(
                    discount.pct if discount else 0
                    for discount in (promotion, self.offers.get((client.offer_code,)))
                )
                unrounded_amount = room.nightly_rate * nights(row) * (100 - pct) / 100
                row.amount = unrounded_amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
                same_id.append(row)
                same_room.append(row)
        return rows

    @cached_property
    def parking(self) -> list[Row]:
        return self._enter_parking(meet)

    @cached_property
    def legacy_parking(self) -> list[Row]:
        return self._enter_parking(
            lambda new, existing: any(
                new.start_date <= day <= new.end_date
                for day in (existing.start_date, existing.end_date)
            )
        )

    def _enter_parking(self, conflicts: Callable[[Row, Row], bool]) -> list[Row]:
        def classify(row: Row, accepted: list[Row]) -> str:
            return get_first_matching_outcome(
                duplicate=lambda: any(
                    other.booking_id == row.booking_id for other in accepted
                ),
                orphan=lambda: not self._stay(row),
                spot_taken=lambda: any(
                    conflicts(self._stay(row), self._stay(other)) for other in accepted
                ),
            )

        return self._enter(
            "parking",
            ["spot_no"],
            classify,
            lambda row: row.daily_rate * nights(self._stay(row)),
        )

    @cached_property
    def dining(self) -> list[Row]:
        def classify(row: Row, accepted: list[Row]) -> str:
            return get_first_matching_outcome(
                duplicate=lambda: any(other.time_s == row.time_s for other in accepted),
                orphan=lambda: not self._stay(row),
                table_taken=lambda: any(
                    abs(other.time_s - row.time_s) <= 10800 for other in accepted
                ),
            )

        return self._enter(
            "dining",
            ["dining_date", "table_no"],
            classify,
            lambda row: row.seats * row.price_per_seat,
        )

    @cached_property
    def reception_shift(self) -> list[Row]:
        def classify(row: Row, accepted: list[Row]) -> str:
            return get_first_matching_outcome(
                duplicate=lambda: any(other.slot == row.slot for other in accepted),
                orphan=lambda: self._unknown_crew(row, "receptionist"),
                second_shift=lambda: any(
                    other.employee_id == row.employee_id for other in accepted
                ),
            )

        return self._enter(
            "reception_shift", ["shift_date"], classify, lambda row: 6 * row.rate
        )

    @cached_property
    def cleaning_shift(self) -> list[Row]:
        def classify(row: Row, accepted: list[Row]) -> str:
            return get_first_matching_outcome(
                duplicate=lambda: any(
                    other.room_no == row.room_no for other in accepted
                ),
                orphan=lambda: (row.property_id, row.room_no) not in self.rooms
                or self._unknown_crew(row, "cleaner"),
                overload=lambda: sum(
                    other.employee_id == row.employee_id for other in accepted
                )
                == 6,
            )

        return self._enter(
            "cleaning_shift", ["shift_date"], classify, lambda row: row.rate
        )

    @cached_property
    def bills(self) -> list[Row]:
        """Admitted bookings with their admitted parking (``spots``), dining (``meals``) and ``total`` charge."""
        spots, meals = (
            group_rows(admitted(rows), "property_id", "booking_id")
            for rows in (self.parking, self.dining)
        )
        bills = [
            Row(**vars(stay), spots=spots[key], meals=meals[key])
            for key, stay in self.stays.items()
        ]
        for bill in bills:
            bill.total = sum(row.amount for row in [bill, *bill.spots, *bill.meals])
        return bills

    @cached_property
    def shifts(self) -> dict[tuple, list[Row]]:
        """Admitted shifts grouped by employee and role."""
        tables = {"receptionist": self.reception_shift, "cleaner": self.cleaning_shift}
        rows = (
            Row(**vars(row), role=role)
            for role, table in tables.items()
            for row in admitted(table)
        )
        return group_rows(rows, "employee_id", "role")

    def move_bookings(self) -> tuple[list[Row], list[tuple]]:
        """Apply booking moves in order. Return the final bookings and each move's outcome, resulting dates and room."""
        stays = {key: copy(stay) for key, stay in self.stays.items()}
        results = []
        by_property = group_rows(stays.values(), "property_id")
        for move in self.data.amendments("booking", "set"):
            stay = stays.get((move.property_id, move.target["booking_id"]))
            if not stay:
                results.append((move.seq, "no_target", None, None, None))
                continue
            patch = {
                column: (move.patch or {}).get(column)
                for column in ("start_date", "end_date", "room_no")
            }
            updated = Row(
                **vars(stay)
                | {
                    column: value
                    for column, value in patch.items()
                    if value is not None
                }
            )
            other_stays = [
                other for other in by_property[(stay.property_id,)] if other is not stay
            ]
            outcome = get_first_matching_outcome(
                invalid=lambda: nights(updated) <= 0,
                orphan=lambda: (updated.property_id, updated.room_no) not in self.rooms,
                room_taken=lambda: any(
                    other.room_no == updated.room_no and meet(updated, other)
                    for other in other_stays
                ),
                applied=lambda: True,
            )
            if outcome == "applied":
                vars(stay).update(vars(updated))
            results.append(
                (move.seq, outcome, stay.start_date, stay.end_date, stay.room_no)
            )
        return list(stays.values()), results

    def _enter(
        self,
        table_name: str,
        group_columns: list[str],
        classify: Callable,
        compute_amount: Callable,
    ) -> list[Row]:
        rows = self.data.rows(table_name)
        for group in group_rows(rows, "property_id", *group_columns).values():
            for index, row in enumerate(group):
                row.outcome = (
                    classify(row, admitted(group[:index])) if row.valid else "invalid"
                )
                row.amount = compute_amount(row) if row.outcome == "admitted" else None
        return rows

    def _stay(self, row: Row) -> Row | None:
        return self.stays.get((row.property_id, row.booking_id))

    def _unknown_crew(self, row: Row, role: str) -> bool:
        return any(
            code is not None and (code, role) not in self.staff
            for code in (row.employee_id, row.substitute_id)
        )
