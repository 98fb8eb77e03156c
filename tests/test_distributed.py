"""Check that distributed primitives stay correct when groups are split and spread hot keys across tasks."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from innledger.distributed import first_come as first_come_module
from innledger.distributed.components import connected_components
from innledger.distributed.first_come import AdmissionConstraints, admit_first_come
from innledger.distributed.groups import first_per_key, lookup, get_max_task_rows
from innledger.distributed.running import (
    OrderedGroups,
    following,
    previous_non_null,
    running_sum,
)
from innledger.distributed.scan import scan_groups
from innledger.distributed.timeline import DisjointIntervals
from innledger.sources.scratch import materialize
from tests.support.datasets import assert_same_rows, tuples
from tests.support.plans import get_physical_plan

ROOM_CONTEST = AdmissionConstraints(("scope",), quotas={"code": 1}, lane="room")
ROTA_CONTEST = AdmissionConstraints(("scope",), quotas={"code": 1, "room": 3})


def create_requests_df(spark, rows):
    numbered_rows = [(seq, 0, *row) for seq, row in enumerate(rows)]
    schema = "seq long, scope int, code int, room int, lo int, hi int"
    return materialize(spark.createDataFrame(numbered_rows, schema).coalesce(2))


def admit_sequentially(rows, constraints):
    admitted = {}
    for seq, (code, room, lo, hi) in enumerate(rows):
        same_room = [other for other in admitted.values() if other[1] == room]
        is_full = (
            any(lo <= other[3] and other[2] <= hi for other in same_room)
            if constraints.lane
            else len(same_room) == 3
        )
        if not is_full and all(other[0] != code for other in admitted.values()):
            admitted[seq] = (code, room, lo, hi)
    return [(seq,) for seq in admitted]


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(0, 6), st.booleans())))
@settings(database=None)
def test_interval_overlap_lookup_matches_brute_force(steps):
    intervals, reference = DisjointIntervals(), set()
    for lo, length, evict in steps:
        overlaps = sorted(
            other for other in reference if lo <= other[1] and other[0] <= lo + length
        )
        assert intervals.meeting(lo, lo + length) == overlaps
        if not overlaps:
            intervals.hold(lo, lo + length, (lo, lo + length))
            reference.add((lo, lo + length))
        elif evict:
            intervals.release(overlaps[0][0])
            reference.remove(overlaps[0])


@pytest.mark.parametrize("contest", [ROOM_CONTEST, ROTA_CONTEST], ids=["rooms", "rota"])
@given(
    st.lists(
        st.tuples(
            st.integers(0, 9), st.integers(0, 2), st.integers(-9, 9), st.integers(1, 4)
        ),
        min_size=10,
    )
)
@settings(max_examples=5, deadline=None, derandomize=True, database=None)
def test_admit_first_come_matches_sequential_admission(spark, contest, requests):
    rows = [(code, room, lo, lo + length) for code, room, lo, length in requests]
    assert_same_rows(
        admit_first_come(create_requests_df(spark, rows), contest).select("seq"),
        admit_sequentially(rows, contest),
    )


def _generate_skewed_requests(randint=random.Random(3).randint):
    """Generate requests where about half use code 0 and about half use room 0."""
    return [
        (
            randint(0, 300) * randint(0, 1),
            randint(0, 40) * randint(0, 1),
            lo := randint(0, 9),
            lo + randint(1, 2),
        )
        for _ in range(1500)
    ]


def _generate_chained_requests():
    """Prefill each room to leave one slot, then chain requests that share a code or room with the previous one."""
    prefill_rows = [
        (1000 + 10 * room + lo, room, lo, lo + 1) for room in range(45) for lo in (3, 6)
    ]
    return prefill_rows + [((i + 1) // 2, i // 2, 0, 1) for i in range(90)]


@pytest.mark.parametrize("contest", [ROOM_CONTEST, ROTA_CONTEST], ids=["rooms", "rota"])
@pytest.mark.parametrize(
    "rows",
    [_generate_skewed_requests(), _generate_chained_requests()],
    ids=["hot room and hot code", "each request hinges on the one before"],
)
def test_oversized_scope_admission_is_exact_and_respects_task_row_limit(
    cramped_spark, monkeypatch, contest, rows
):
    group_sizes = []

    def spy_scan_groups(df, keys, *args):
        group_sizes.extend(size for size, in tuples(df.groupBy(*keys).count(), "count"))
        return scan_groups(df, keys, *args)

    monkeypatch.setattr(first_come_module, "scan_groups", spy_scan_groups)
    admitted_df = admit_first_come(create_requests_df(cramped_spark, rows), contest)
    assert_same_rows(admitted_df.select("seq"), admit_sequentially(rows, contest))
    assert max(group_sizes) <= get_max_task_rows(cramped_spark)


def test_ordered_groups_match_window_functions_and_split_hot_key(cramped_spark):
    df = cramped_spark.range(3000).selectExpr(
        "IF(id % 5 < 4, 7, id % 50) AS owner",
        "hash(id) AS moment",
        "IF(id % 997 < 2 OR id % 5 = 4, id, NULL) AS amount",
    )
    groups = OrderedGroups.of(df, ["owner"], ["moment"])
    result = groups.with_columns(
        total=running_sum("amount"),
        before=previous_non_null("amount"),
        after=following("amount"),
    )
    window = "OVER (PARTITION BY owner ORDER BY moment)"
    exprs = [
        f"coalesce(sum(amount) {window}, 0)",
        *(f"{fn}(amount) IGNORE NULLS {window}" for fn in ("lag", "lead")),
    ]
    assert_same_rows(result.rows, tuples(df.selectExpr("*", *exprs)))
    assert max(Counter(tuples(groups.sliced, "owner", "_slice")).values()) < 1000


def test_connected_components_on_path_star_and_pair_graphs(cramped_spark):
    path_edges = cramped_spark.range(0, 299).selectExpr("id + 1 AS a", "id AS b")
    star_edges = cramped_spark.range(1000, 1500).selectExpr("id AS a", "1499L AS b")
    pair_edges = cramped_spark.range(2).selectExpr("2000 + id AS a", "2001 - id AS b")
    components = [range(0, 300), range(1000, 1500), range(2000, 2002)]
    expected = [
        (node, component[0], len(component))
        for component in components
        for node in component
    ]
    assert_same_rows(
        connected_components(path_edges.union(star_edges).union(pair_edges)), expected
    )


def test_scan_groups_preserves_order_across_arrow_batches(spark):
    def summarize(rows):
        ids = [row.id for row in rows]
        yield len(ids), ids == sorted(ids)

    df = spark.range(50_000).selectExpr("-id AS id", "id % 2 AS side")
    assert (
        tuples(scan_groups(df, ["side"], ["id"], summarize, "n int, in_order boolean"))
        == [(25_000, True)] * 2
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS code", "hash(id) AS seq"
    )
    lookup_df = first_per_key(df, ["code"]).selectExpr(
        "int(code) AS code", "seq AS first_seq"
    )
    duplicate_counts_df = (
        lookup(df, lookup_df, ["code"]).where("seq > first_seq").groupBy("code").count()
    )
    assert tuples(duplicate_counts_df) == [(0, 54_000)]
    assert "skew=true" in get_physical_plan(duplicate_counts_df)
