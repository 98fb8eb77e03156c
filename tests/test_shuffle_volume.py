"""Jobs do not shuffle rows that they leave unchanged. The historical data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from innledger.distributed import sieve
from innledger.operators import backlog
from innledger.operators.admission import admit_batch
from innledger.schema import TABLES
from tests.support.datasets import Dataset, assert_same_rows, tuples
from tests.support.plans import force_evaluation, measure_shuffle_rows
from tests.support.small_hotel import (
    amendment,
    booking,
    make_cleaning_shift,
    dining,
    september,
    make_small_hotel,
)

HISTORY_SIZE = 3000


@pytest.fixture(scope="module")
def old_hotel(spark, tmp_path_factory):
    """Return the small hotel dataset with a long history, a few amendments and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    days = {
        f"H{number}": date(1990, 1, 1) + timedelta(2 * number)
        for number in range(HISTORY_SIZE)
    }
    tables = make_small_hotel(
        booking=[
            booking(booking_id, day, day + timedelta(1), 101)
            for booking_id, day in days.items()
        ],
        dining=[
            dining(day, "9:00", 1, booking_id=booking_id)
            for booking_id, day in days.items()
        ],
        cleaning_shift=[make_cleaning_shift(day, 101, "E3") for day in days.values()],
        amendment=[
            amendment(
                "cleaning_shift",
                "set",
                {"shift_date": days["H1"], "room_no": 101},
                {"rate": Decimal(9)},
            ),
            amendment(
                "dining",
                "set",
                {"dining_date": september(17), "time_s": 46800, "table_no": 6},
                {"seats": 4},
            ),
            amendment("booking", "set", {"booking_id": "H2"}, {"room_no": 102}),
            amendment("booking", "delete", {"booking_id": "H3"}),
            amendment("booking", "rekey", {"booking_id": "H4"}, {"booking_id": "X4"}),
        ],
    )
    return Dataset.write(session, tmp_path_factory.mktemp("old_hotel"), tables)


@pytest.mark.parametrize("words", [2, sieve._WORDS], ids=["full", "roomy"])
def test_bloom_filter_loses_no_rows_even_when_saturated(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(1000).selectExpr("nullif(id, 1) AS number", "string(id) AS code")
    keys_df = spark.range(0, 1000, 20).selectExpr("int(id) AS number")
    candidates, unmatched = map(
        tuples, sieve.bloom_split(df, keys_df, df.where("code = '1'").select("code"))
    )
    assert_same_rows(candidates + unmatched, tuples(df))
    expected = {(number, str(number)) for number in range(0, 1000, 20)}
    assert expected | {(None, "1")} <= set(candidates) and expected <= set(
        tuples(sieve.bloom_prefilter(df, keys_df))
    )


@pytest.mark.parametrize(
    "stage",
    [
        "amend_shifts",
        "post_bill_changes",
        "amend_bookings",
        "delete_unreferenced",
        "cascade_rekey_parents",
    ],
)
def test_small_amendment_batch_does_not_shuffle_history(old_hotel, stage):
    def apply_amendments():
        tables, outcomes_df = backlog.AMENDMENT_STAGES[stage](
            old_hotel.source, old_hotel.source["amendment"]
        )
        force_evaluation(outcomes_df, *tables.values())

    # Moving a booking still requires shuffling the dates of all other stays once.
    required_rows = HISTORY_SIZE if stage == "amend_bookings" else 0
    assert (
        0
        < measure_shuffle_rows(old_hotel.spark, apply_amendments)
        < required_rows + HISTORY_SIZE / 2
    )


@pytest.mark.parametrize("name", ["booking", "dining", "cleaning_shift"])
def test_small_admission_batch_does_not_shuffle_history(old_hotel, name):
    df = old_hotel.source[name]

    def run_admission():
        force_evaluation(
            admit_batch(
                df.where("seq < 4"),
                TABLES[name],
                old_hotel.source,
                df.where("seq >= 4"),
            )
        )

    assert 0 < measure_shuffle_rows(old_hotel.spark, run_admission) < HISTORY_SIZE / 2


@pytest.mark.parametrize("name", ["booking", "cleaning_shift"])
def test_load_shuffles_each_request_once_regardless_of_foreign_keys(old_hotel, name):
    # There is at most one promotion per date, so Spark broadcasts the table for a hotel chain of any size.
    parents = {
        **old_hotel.source,
        "promotion": old_hotel.source["promotion"].hint("broadcast"),
    }

    def run_load():
        force_evaluation(admit_batch(old_hotel.source[name], TABLES[name], parents))

    # Detecting high-volume days shuffles one count per day, and each historical shift is on a distinct day.
    day_counts = HISTORY_SIZE if name == "cleaning_shift" else 0
    assert (
        HISTORY_SIZE
        < measure_shuffle_rows(old_hotel.spark, run_load) - day_counts
        < 1.5 * HISTORY_SIZE
    )
