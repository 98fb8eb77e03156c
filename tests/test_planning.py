"""Jobs with many valid solutions satisfy their constraints, and optimization jobs reach the optimum."""

from collections import Counter
from datetime import date
from decimal import Decimal
from functools import cache
from itertools import pairwise
from types import SimpleNamespace

import pytest

from innledger.operators import packing, replanning
from innledger.plans import scheduling, staffing
from tests.support.clerk import admit_in_arrival_order, group_rows, meet, nights
from tests.support.datasets import Dataset, assert_same_rows, on, tuples
from tests.support.plans import track_max_group_sizes
from tests.support.small_hotel import booking, make_small_hotel


def get_day_ordinals(stay) -> range:
    return range(stay.start_date.toordinal(), stay.end_date.toordinal() + 1)


def assert_no_overlapping_stays(stays, *key_cols):
    for group in group_rows(stays, *key_cols).values():
        assert not any(
            meet(*pair)
            for pair in pairwise(sorted(group, key=lambda stay: stay.start_date))
        )


@on("sample", "tangled", "cramped", "empty")
def test_repack_parking_uses_minimum_spots_without_overlaps(data):
    stays = group_rows(data.kept("booking"), "property_id", "booking_id")
    stay_by_seq = {
        row.seq: stay
        for row in data.kept("parking")
        for stay in stays[row.property_id, row.booking_id]
    }
    rows = data.run(scheduling.repack_parking).collect()
    plan = [
        SimpleNamespace(**vars(stay_by_seq[row.seq]) | row.asDict()) for row in rows
    ]

    assert sorted(row.seq for row in plan) == sorted(stay_by_seq)
    assert_no_overlapping_stays(plan, "property_id", "new_spot_no")
    for cars in group_rows(plan, "property_id").values():
        peak_occupancy = max(
            Counter(day for car in cars for day in get_day_ordinals(car)).values()
        )
        assert all(
            1 <= car.new_spot_no <= car.spots_needed == peak_occupancy for car in cars
        )


def test_repack_parking_assigns_distinct_spots_to_many_identical_stays(spark):
    cars = spark.range(70_000).selectExpr(
        "id AS seq", "1L AS property_id", "string(id) AS booking_id"
    )
    arrival_expr = "date_add(DATE '2018-09-01', int(seq % 3))"
    stays = cars.selectExpr(
        "*", f"{arrival_expr} AS start_date", f"date_add({arrival_expr}, 1) AS end_date"
    )
    daily_df = packing.repack_parking(cars, stays).selectExpr(
        "*", "explode(array(seq % 3, seq % 3 + 1)) AS day"
    )
    agg_exprs = (
        "count(DISTINCT day, new_spot_no)",
        "min(new_spot_no)",
        "max(new_spot_no)",
        "max(spots_needed)",
    )
    assert tuples(daily_df.selectExpr("count(*)", *agg_exprs)) == [
        (140_000, 140_000, 1, 46_667, 46_667)
    ]


@on("sample", "tangled", "empty")
def test_best_room_yield_matches_dynamic_programming_reference(data):
    key_cols = ("property_id", "room_no")
    expected = []
    for key, stays in group_rows(
        admit_in_arrival_order(data.kept("booking"), key_cols, meet), *key_cols
    ).items():
        stays_by_end, yields = group_rows(stays, "end_date"), {}
        for (day,) in sorted(stays_by_end):
            yields[day] = max(
                nights(stay)
                + max(
                    (best for end, best in yields.items() if end < stay.start_date),
                    default=0,
                )
                for stay in stays_by_end[(day,)]
            )
        expected.append(
            (
                *key,
                sum(nights(stay) for stay in stays if stay.blocked_by is None),
                max(yields.values()),
            )
        )
    assert_same_rows(data.run(scheduling.best_room_yield), expected)


@on("sample", "tangled", "empty")
def test_cleaning_rota_is_balanced_and_within_limit(data):
    assert_fair_rota(data)


def test_rooms_beyond_crew_capacity_stay_unassigned(hotel_with):
    rota = assert_fair_rota(
        hotel_with(
            booking=[booking(f"N{room_no}", 1, 2, room_no) for room_no in range(1, 21)]
        )
    )
    assert sum(row.employee_id is None for row in rota) == 2


def assert_fair_rota(data) -> list:
    cleaners = {
        row.employee_id
        for row in data.rows("staff")
        if row.valid and row.role == "cleaner"
    }
    crews = {}
    for shift in data.kept("cleaning_shift"):
        crews.setdefault(
            (shift.property_id, shift.shift_date.replace(day=1)), set()
        ).add(shift.employee_id)
    rota = data.run(staffing.plan_cleaning_rota).collect()

    checkouts = group_rows(data.kept("booking"), "property_id", "end_date", "room_no")
    assert sorted(row[:3] for row in rota) == sorted(checkouts)
    for (property_id, day), rooms in group_rows(
        rota, "property_id", "shift_date"
    ).items():
        crew = crews.get((property_id, day.replace(day=1)), set()) & cleaners
        assigned = Counter(
            room.employee_id for room in rooms if room.employee_id is not None
        )
        workloads = [assigned[employee_id] for employee_id in crew] or [0]
        assert {room.crew_size for room in rooms} == {len(crew)}
        assert sum(workloads) == assigned.total() == min(len(rooms), 6 * len(crew))
        assert max(workloads) - min(workloads) <= 1
    return rota


@on("sample", "tangled", "cramped")
def test_replan_keeps_accepted_stays_and_places_more(data):
    assert assert_valid_plan(data, data.run(scheduling.replan_rooms))["fitted"] > 0


def test_replan_handles_empty_tables(empty):
    assert empty.run(scheduling.replan_rooms).isEmpty()


@pytest.mark.parametrize(
    ("first", "last", "fitted"), [(8, 9, 7), (8, date(2019, 3, 1), 6)]
)
def test_replan_considers_every_room_for_many_identical_requests(
    hotel_with, first, last, fitted
):
    data = hotel_with(
        booking=[booking(f"N{number}", first, last, 101) for number in range(20)]
    )
    assert (
        assert_valid_plan(data, data.run(scheduling.replan_rooms))["fitted"] == fitted
    )


def test_replan_finds_free_room_for_displaced_stay_at_any_property_size(
    spark, tmp_path
):
    sizes = (3, 512, 513, 3000)
    tables = {"room": [], "booking": []}
    for size in sizes:
        rooms = [
            {"room_no": room_no, "beds": 5 if room_no == 1 else 2}
            for room_no in range(1, size + 1)
        ]
        stays = [
            booking(f"R{room_no}", 1, 3, room_no, guests=2)
            for room_no in range(1, size + 1)
            if room_no != 2
        ]
        stays.append(booking("party", 1, 3, 1, guests=5))
        tables["room"] += [
            {**row, "property_id": size, "nightly_rate": Decimal(50), "deposit": 0}
            for row in rooms
        ]
        tables["booking"] += [{**row, "property_id": size} for row in stays]
    changed_df = (
        Dataset.write(spark, tmp_path, make_small_hotel(**tables))
        .run(scheduling.replan_rooms)
        .where("status != 'kept'")
    )
    expected = [
        (size, *change)
        for size in sizes
        for change in (("R1", 2, "moved"), ("party", 1, "fitted"))
    ]
    assert_same_rows(
        changed_df.select("property_id", "booking_id", "new_room_no", "status"),
        expected,
    )


def test_replan_is_independent_of_task_size(tangled, cramped):
    assert_same_rows(
        cramped.run(scheduling.replan_rooms),
        tuples(tangled.run(scheduling.replan_rooms)),
    )


def test_replan_splits_property_history_across_tasks(sample, monkeypatch):
    group_sizes = track_max_group_sizes(monkeypatch, replanning)
    sample.run(scheduling.replan_rooms)
    assert (
        max(group_sizes)
        < max(map(len, group_rows(sample.kept("booking"), "property_id").values())) / 5
    )


def test_replan_moves_stay_to_fit_larger_party(spark, tmp_path):
    tables = make_small_hotel(
        booking=[booking("N1", 1, 3, 301, guests=2), booking("N2", 2, 4, 301, guests=5)]
    )
    data = Dataset.write(
        spark, tmp_path, {"room": tables["room"], "booking": tables["booking"][-2:]}
    )
    plan = data.run(scheduling.replan_rooms).select(
        "booking_id", "new_room_no", "status"
    )
    assert_same_rows(plan, [("N1", 103, "moved"), ("N2", 301, "fitted")])


def test_replan_moves_stays_regardless_of_stay_or_request_length(spark, tmp_path):
    late_end = date(2019, 3, 1)
    tables = {"room": [], "booking": []}
    for index, (couple_end, party_end) in enumerate(
        [(3, late_end), (late_end, 4), (late_end, late_end)]
    ):
        rooms = [{"room_no": 1, "beds": 5}, {"room_no": 2, "beds": 2}]
        parties = [
            booking(booking_id, 2, party_end, 1, guests=5)
            for booking_id in ("party", "late")
        ]
        stays = [booking("couple", 1, couple_end, 1, guests=2), *parties]
        property_key = {"property_id": 10 + index}
        tables["room"] += [
            {**row, **property_key, "nightly_rate": Decimal(50), "deposit": 0}
            for row in rooms
        ]
        tables["booking"] += [{**row, **property_key} for row in stays]
    plan = (
        Dataset.write(spark, tmp_path, make_small_hotel(**tables))
        .run(scheduling.replan_rooms)
        .where("property_id >= 10")
    )
    outcomes = [
        ("couple", 2, "moved"),
        ("party", 1, "fitted"),
        ("late", None, "unplaced"),
    ]
    expected = [
        (property_id, *outcome) for property_id in (10, 11, 12) for outcome in outcomes
    ]
    assert_same_rows(
        plan.select("property_id", "booking_id", "new_room_no", "status"), expected
    )


def test_replan_skips_finished_properties_in_later_passes(spark, tmp_path, monkeypatch):
    rooms = [{"room_no": 1, "beds": 5}, {"room_no": 2, "beds": 2}]
    stays = [
        booking("couple", 1, date(2019, 3, 1), 1, guests=2),
        booking("party", 2, 4, 1, guests=5),
    ]
    tables = make_small_hotel(
        room=[
            {**row, "property_id": 10, "nightly_rate": Decimal(50), "deposit": 0}
            for row in rooms
        ],
        booking=[{**row, "property_id": 10} for row in stays],
    )
    properties_per_pass = []
    original_still_open = replanning._still_open

    def spy_still_open(requests, placed):
        properties_per_pass.append(set(tuples(placed, "property_id")))
        return original_still_open(requests, placed)

    monkeypatch.setattr(replanning, "_still_open", spy_still_open)
    data = Dataset.write(spark, tmp_path, tables)
    assert assert_valid_plan(data, data.run(scheduling.replan_rooms))["moved"] == 1
    assert properties_per_pass[-2:] == [{(1,), (10,)}, {(10,)}]


def assert_valid_plan(data, plan) -> Counter:
    beds = {
        (room.property_id, room.room_no): room.beds
        for room in data.rows("room")
        if room.valid
    }
    requests = data.kept("booking")
    within_capacity = (
        row
        for row in requests
        if row.guests <= beds.get((row.property_id, row.room_no), 0)
    )
    decisions = admit_in_arrival_order(
        within_capacity, ("property_id", "room_no"), meet
    )
    accepted_keys = {
        (row.property_id, row.booking_id) for row in decisions if row.blocked_by is None
    }

    rows = plan.collect()
    request_cols = (
        "property_id",
        "booking_id",
        "start_date",
        "end_date",
        "guests",
        "room_no",
    )
    assert sorted(row[:6] for row in rows) == sorted(
        group_rows(requests, *request_cols)
    )
    assert {row[:2] for row in rows if row.status in ("kept", "moved")} == accepted_keys
    placed = [row for row in rows if row.status != "unplaced"]
    assert all(row.guests <= beds[row.property_id, row.new_room_no] for row in placed)
    assert_no_overlapping_stays(placed, "property_id", "new_room_no")
    assert_no_room_can_be_cleared(
        beds, placed, [row for row in rows if row.status == "unplaced"]
    )
    return Counter(row.status for row in rows)


def assert_no_room_can_be_cleared(beds, placed, unplaced):
    def to_spec(stay):
        return stay.property_id, stay.guests, get_day_ordinals(stay)

    occupancy = {room: {} for room in beds}
    for stay in placed:
        occupancy[stay.property_id, stay.new_room_no].update(
            dict.fromkeys(get_day_ordinals(stay), to_spec(stay))
        )

    def get_conflicts(property_id, guests, days):
        calendars = (
            occupancy[room]
            for room, count in beds.items()
            if room[0] == property_id and count >= guests
        )
        return (
            {calendar[day] for day in days if day in calendar} for calendar in calendars
        )

    can_move = cache(lambda spec: not all(get_conflicts(*spec)))
    assert not any(
        all(map(can_move, others))
        for spec in set(map(to_spec, unplaced))
        for others in get_conflicts(*spec)
    )
