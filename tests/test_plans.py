"""Plans read only what they need and stay in the JVM. Every job run on ``tangled`` also has its plans checked."""

import re

import pytest
from pyspark.sql import functions as F

from innledger.plans import billing, integrity, reports, scheduling, staffing
from innledger.schema import PARENT_TABLES, TABLES
from tests.support.datasets import Dataset
from tests.support.plans import assert_scalable, get_physical_plan
from tests.support.small_hotel import september


@pytest.fixture(scope="module")
def large(spark, hotel):
    """Return the small hotel dataset with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Dataset(session, hotel.path)


def get_scan_detail(plan: str, table: str, detail: str) -> str:
    (scan,) = (line for line in plan.splitlines() if f"/{table}.parquet" in line)
    return re.search(rf"{detail}: (.*?)(, \w+: |$)", scan)[1]


def test_assert_scalable_rejects_cross_joins_and_unpartitioned_windows(spark):
    numbers_df = spark.range(10)
    for df in (
        numbers_df.join(numbers_df),
        numbers_df.select(F.expr("row_number() OVER (ORDER BY -id)")),
    ):
        with pytest.raises(AssertionError):
            assert_scalable(df)


def test_booking_folio_scans_each_table_once_without_forced_broadcast(large):
    plan = get_physical_plan(large.run(billing.booking_folio))
    assert plan.count("FileScan") == 7
    assert "Broadcast" not in plan and "Arrow" not in plan
    assert (
        get_scan_detail(plan, "client", "PushedFilters").count("IsNotNull(offer_code)")
        == 1
    )


def test_foreign_key_check_uses_one_join_and_one_scan_per_child_and_parent(large):
    plan = get_physical_plan(large.run(integrity.check_foreign_keys))
    assert plan.count("SortMergeJoin") == 1
    assert plan.count("FileScan") == sum(
        bool(table.links) for table in TABLES.values()
    ) + len(PARENT_TABLES)


def test_checkout_total_pushes_down_property_filter(large):
    plan = get_physical_plan(
        large.run(reports.checkout_total, 1, 303, september(20), september(25))
    )
    for table in ("booking", "parking", "dining", "room"):
        assert "EqualTo(property_id,1)" in get_scan_detail(plan, table, "PushedFilters")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (staffing.reception_rota, "reception_shift"),
        (staffing.cleaning_workload, "cleaning_shift"),
    ],
)
def test_rota_pushes_down_period_filter_and_prunes_substitute_column(large, job, table):
    plan = get_physical_plan(large.run(job))
    assert "GreaterThanOrEqual(shift_date,2018-09-01)" in get_scan_detail(
        plan, table, "PushedFilters"
    )
    assert "substitute_id" not in get_scan_detail(plan, table, "ReadSchema")


@pytest.mark.parametrize(
    ("job", "limit"), [(billing.dining_charges, 1), (reports.top_clients, 10)]
)
def test_rankings_apply_window_group_limit_before_shuffle(large, job, limit):
    assert re.search(
        rf"Exchange .*\n.*WindowGroupLimit .*, {limit}, Partial",
        get_physical_plan(large.run(job)),
    )


@pytest.mark.parametrize(
    "job",
    [
        scheduling.room_conflicts,
        scheduling.parking_conflicts,
        scheduling.table_conflicts,
    ],
)
def test_conflict_join_keys_include_time_bucket(large, job):
    assert re.search(r"SortMergeJoin \[[^\]]*bucket", get_physical_plan(large.run(job)))
