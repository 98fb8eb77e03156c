"""Check that estimates stay within their error bounds and models outperform naive baselines on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from innledger.models import dining_uptake, occupancy_forecast, unusual_bills
from innledger.operators import sketches
from innledger.plans import insights
from innledger.plans.inputs import load_clean_folio, load_clean_tables
from innledger.plans.inputs_sql import BILLS_CTE, CLEAN_ROWS_CTE
from innledger.plans.reports_sql import NIGHTLY_OCCUPANCY
from innledger.sources.output import OutputFolder
from tests.support.clerk import group_rows, nights
from tests.support.datasets import assert_same_rows, on, tuples
from tests.support.small_hotel import booking, dining, parking


@pytest.fixture(scope="module")
def many_requests(spark):
    """Generate requests with far more distinct clients than any sketch can hold.

    Client 0 accounts for a third of the requests; clients 1 and 2 each account for a small share.
    """
    return spark.range(240_000).selectExpr(
        "id % 2 AS property_id",
        "date_add(DATE '2018-01-01', int(id % 59)) AS start_date",
        """string(CASE WHEN id % 3 = 0 THEN 0 WHEN id % 600 IN (1, 2, 4) THEN 1
                       WHEN id % 1200 IN (5, 7, 8) THEN 2 ELSE id END) AS client_id""",
    )


@on("sample", "tangled", "empty")
def test_approx_distinct_clients_is_exact_for_small_groups(data):
    clients = defaultdict(set, {("chain", None, None): set()})
    for row in data.rows("booking"):
        if row.valid:
            property_id = row.property_id
            month = row.start_date.replace(day=1)
            groups = [
                ("property_month", property_id, month),
                ("property", property_id, None),
                ("month", None, month),
            ]
            for group in [*groups, ("chain", None, None)]:
                clients[group].add(row.client_id)
    estimates = data.run(insights.approx_distinct_clients).collect()
    assert Counter(row[:3] for row in estimates) == Counter(clients.keys())
    for row in estimates:
        exact_count = len(clients[row[:3]])
        assert row.clients == (
            exact_count
            if exact_count <= 2**13
            else pytest.approx(exact_count, rel=0.05)
        )


def test_approx_distinct_clients_is_within_tolerance_for_large_groups_and_ignores_duplicates(
    many_requests,
):
    groups = many_requests.cube("property_id", F.trunc("start_date", "month"))
    exact_counts = {
        row[:2]: row[2] for row in groups.agg(F.count_distinct("client_id")).collect()
    }
    estimates = tuples(sketches.approx_distinct_clients(many_requests))
    assert {row[1:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05
    )
    with_duplicates_df = many_requests.union(
        many_requests.sample(0.5, seed=1)
    ).repartition(5)
    assert_same_rows(sketches.approx_distinct_clients(with_duplicates_df), estimates)


@on("sample", "tangled", "empty")
def test_bill_quantiles_are_observed_totals_within_rank_error(data):
    checkout_month = "date_trunc('month', end_date)::DATE AS month"
    bills = data.query(
        f"WITH {CLEAN_ROWS_CTE}, {BILLS_CTE} SELECT total, {checkout_month} FROM bills"
    )
    months = group_rows(bills, "month")
    estimates = data.run(insights.approx_bill_quantiles).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (month, pct) for (month,) in months for pct in (50, 90, 99)
    )
    for row in estimates:
        totals, quantile = [
            bill.total for bill in months[(row.month,)]
        ], row.percentile / 100
        assert row.bills == len(totals) and row.total in totals
        assert (
            sum(total < row.total for total in totals)
            <= (quantile + 0.002) * row.bills + 1
        )
        assert (
            sum(total <= row.total for total in totals)
            >= (quantile - 0.002) * row.bills - 1
        )


def assert_frequent_clients(estimates_df, counts: Counter):
    estimates = dict(tuples(estimates_df))
    total = counts.total()
    assert {
        client for client, count in counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for client, estimate in estimates.items():
        assert (
            counts[client] >= 0.003 * total
            and abs(estimate - counts[client]) <= 0.001 * total + 1
        )


@on("sample", "tangled", "empty")
def test_frequent_clients(data):
    counts = Counter(row.client_id for row in data.rows("booking") if row.valid)
    assert_frequent_clients(data.run(insights.approx_frequent_clients), counts)


def test_frequent_clients_are_detected_in_long_tailed_data(many_requests):
    counts = Counter(dict(tuples(many_requests.groupBy("client_id").count())))
    assert_frequent_clients(sketches.approx_frequent_clients(many_requests), counts)


def test_occupancy_forecast_outperforms_property_mean_baseline(sample):
    history = insights.DEMAND_HISTORY
    horizon = insights.DEMAND_HORIZON
    occupancy = {
        (row.property_id, row.night): row.rooms_occupied
        for row in sample.query(NIGHTLY_OCCUPANCY)
    }
    rooms = Counter(room.property_id for room in sample.rows("room") if room.valid)
    means = Counter()
    for (property_id, night), count in occupancy.items():
        if history.first <= night <= history.last:
            means[property_id] += count / ((history.last - history.first).days + 1)

    rows = sample.run(insights.forecast_occupancy).collect()
    forecast_dates = [horizon.first + timedelta(days) for days in range(62)]
    assert sorted(row[:2] for row in rows) == [
        (key, night) for key in sorted(rooms) for night in forecast_dates
    ]
    assert all(
        row.actual == occupancy.get(row[:2], 0)
        and 0 <= row.forecast <= rooms[row.property_id]
        for row in rows
    )
    total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_abs_error <= 0.8 * sum(
        abs(means[row.property_id] - row.actual) for row in rows
    )


def test_future_bookings_do_not_leak_into_forecast(sample):
    booking_df = sample.source.kept("booking")
    room_df = sample.source.kept("room")
    with_future_df, without_future_df = (
        occupancy_forecast.forecast_occupancy(
            df, room_df, insights.DEMAND_HISTORY, insights.DEMAND_HORIZON
        )
        for df in (booking_df, booking_df.where("start_date <= '2018-11-30'"))
    )
    assert_same_rows(
        with_future_df.drop("actual"), tuples(without_future_df.drop("actual"))
    )


def test_dining_uptake_model_meets_auc_threshold(sample, tmp_path):
    dining_by_booking = group_rows(sample.kept("dining"), "property_id", "booking_id")
    test_keys = [
        (row.property_id, row.booking_id)
        for row in sample.kept("booking")
        if row.start_date >= date(2018, 10, 1)
    ]
    rows = sample.run(insights.predict_dining_uptake, str(tmp_path / "model")).collect()

    assert list(tmp_path.glob("model/*/model/metadata"))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, key in dining_by_booking) for key in test_keys
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    pos_scores, neg_scores = (
        np.array([row.probability for row in rows if row.dined == label])
        for label in (True, False)
    )
    assert (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2 >= 0.65


def test_each_training_run_saves_new_model_version(hotel, tmp_path):
    for _ in range(2):
        hotel.run(insights.predict_dining_uptake, str(tmp_path))
    assert OutputFolder(hotel.spark, str(tmp_path)).versions_with("model") == [0, 1]


def test_dining_labels_of_scored_bookings_do_not_leak_into_features(tangled):
    booking_df, dining_df, room_df = (
        tangled.source.kept(name) for name in ("booking", "dining", "room")
    )
    past_dining_df = dining_df.join(
        booking_df.where("start_date < '2018-10-01'"),
        ["property_id", "booking_id"],
        "left_semi",
    )
    features_df, past_only_features_df = (
        dining_uptake.build_uptake_examples(
            booking_df, df, room_df, date(2018, 10, 1)
        ).drop("dined")
        for df in (dining_df, past_dining_df)
    )
    assert sorted(tuples(features_df)) == sorted(tuples(past_only_features_df))


def test_client_segments_meet_explained_variance_threshold(sample):
    client_ids = {row.client_id for row in sample.rows("client")}
    services = [
        group_rows(sample.kept(name), "property_id", "booking_id")
        for name in ("parking", "dining")
    ]
    expected_features = {
        client: [len(stays), np.mean([nights(stay) for stay in stays])]
        + [
            np.mean([(stay.property_id, stay.booking_id) in usage for stay in stays])
            for usage in services
        ]
        for (client,), stays in group_rows(sample.kept("booking"), "client_id").items()
        if client in client_ids
    }
    rows = sample.run(insights.segment_clients).collect()
    assert sorted(row.client_id for row in rows) == sorted(expected_features)
    points, segments = np.array([row[1:5] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    assert np.allclose(points, [expected_features[row.client_id] for row in rows])
    assert set(segments) == set(range(5)) and len({row[1:] for row in rows}) == len(
        {row[1:5] for row in rows}
    )

    points[:, :2] = np.log(points[:, :2])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    within_sse = sum(
        ((points[segments == k] - points[segments == k].mean(axis=0)) ** 2).sum()
        for k in range(5)
    )
    assert within_sse <= 0.55 * (points**2).sum()


def test_flags_only_bills_with_data_entry_errors(hotel_with):
    randint = random.Random(1).randint
    stays = [booking(f"N{n}", 1, 1 + randint(1, 7), 202, guests=2) for n in range(200)]
    meals = [
        dining(1, "20:00", 100 + n, randint(1, 3), randint(20, 45), f"N{n}")
        for n in range(200)
    ]
    spots = [parking(100 + n, f"N{n}", randint(8, 12)) for n in range(200)]
    # Inject synthetic data entry errors: a wrong year, shifted decimal points and a repeated digit.
    stays[0]["end_date"] = date(2019, 9, 3)
    meals[1]["price_per_seat"] = Decimal("350.00")
    meals[2]["price_per_seat"] = Decimal("3.50")
    meals[3]["seats"] = 22
    spots[4]["daily_rate"] = Decimal("95.00")
    spots[5]["daily_rate"] = Decimal(0)
    meals[6]["dining_date"] = date(2018, 11, 1)
    flagged_df = hotel_with(booking=stays, dining=meals, parking=spots).run(
        insights.flag_unusual_bills
    )
    expected = {
        "N0": "date",
        "N1": "price",
        "N2": "price",
        "N3": "seat_count",
        "N4": "price",
        "N6": "date",
    }
    assert_same_rows(flagged_df.select("booking_id", "suspect"), expected.items())


def test_shifted_decimal_in_room_rate_flags_all_affected_bills(sample):
    tables = load_clean_tables(sample.source, "room", "parking", "dining")
    folio_df = load_clean_folio(sample.source)
    rooms = sorted(tuples(tables["room"], "nightly_rate", "property_id", "room_no"))
    # Inject synthetic rate errors into the cheapest room, two mid-priced rooms and the most expensive room.
    room_by_factor = {
        100: rooms[0],
        10: rooms[len(rooms) // 3],
        0.1: rooms[2 * len(rooms) // 3],
        0.01: rooms[-1],
    }
    when_clauses = " ".join(
        f"WHEN '{room[1]}/{room[2]}' THEN {factor}"
        for factor, room in room_by_factor.items()
    )
    rate_factor = F.expr(f"CASE property_id || '/' || room_no {when_clauses} END")
    tables["room"] = tables["room"].withColumn(
        "nightly_rate", F.col("nightly_rate") * F.nvl(rate_factor, F.lit(1))
    )
    flagged = set(
        tuples(
            unusual_bills.flag_unusual_bills(folio_df, **tables),
            "property_id",
            "booking_id",
        )
    )
    affected = set(
        tuples(folio_df.where(rate_factor.isNotNull()), "property_id", "booking_id")
    )
    assert len(affected) > 100 and affected <= flagged


def test_anomaly_score_is_stable_when_property_gains_one_booking(hotel_with):
    stays = [booking(f"N{n}", 1, 20, 101) for n in range(300)]
    for count in (99, 100):
        stays += [
            {**booking(f"N{n}", 1, 3 if n else 20, 101), "property_id": count}
            for n in range(count)
        ]
    room = {"room_no": 101, "beds": 2, "nightly_rate": Decimal(50), "deposit": 0}
    rooms = [{**room, "property_id": count} for count in (99, 100)]
    flagged = (
        hotel_with(booking=stays, room=rooms)
        .run(insights.flag_unusual_bills)
        .where("property_id > 1")
        .collect()
    )
    assert [row.booking_id for row in flagged] == ["N0", "N0"]
    assert flagged[0].score == pytest.approx(flagged[1].score, rel=0.01)


def test_flags_all_year_long_stays_with_low_overall_flag_rate(sample):
    bills = sample.query(
        f"WITH {CLEAN_ROWS_CTE}, {BILLS_CTE} SELECT property_id, booking_id, nights FROM bills"
    )
    flagged = set(
        tuples(sample.run(insights.flag_unusual_bills), "property_id", "booking_id")
    )
    long_stays = {
        (bill.property_id, bill.booking_id) for bill in bills if bill.nights > 150
    }
    assert long_stays and long_stays <= flagged and len(flagged) < 0.02 * len(bills)


@on("hotel", "tangled", "empty")
@pytest.mark.parametrize(
    "job",
    [
        insights.forecast_occupancy,
        insights.predict_dining_uptake,
        insights.segment_clients,
        insights.flag_unusual_bills,
    ],
)
def test_models_return_no_nulls_or_nans_on_edge_case_datasets(data, job):
    assert all(
        value is not None and value == value
        for row in data.run(job).collect()
        for value in row
    )
