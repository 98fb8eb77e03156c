"""Check that every job with a reference SQL query exactly matches that query's result in DuckDB."""

import importlib
import pkgutil
from concurrent.futures import Future
from functools import cache

import pytest

from innledger import plans
from tests.support.datasets import assert_same_rows

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}

# Jobs that split large groups into slices or shards, or contract a graph iteratively.
_SPLITTING_JOBS = [
    "client_history",
    "conflict_clusters",
    "cover_pools",
    "folio_ledger",
    "parking_conflicts",
    "post_bill_changes",
    "post_pay_changes",
    "price_at_entry",
    "room_conflicts",
    "room_rate_history",
    "table_conflicts",
]


def _collect_jobs_with_sql() -> dict[str, tuple]:
    registry = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            queries, jobs = (
                importlib.import_module(name)
                for name in (module.name, module.name[: -len("_sql")])
            )
            job_names = (
                name
                for name, job in vars(jobs).items()
                if callable(job) and hasattr(queries, name.upper())
            )
            registry.update(
                {
                    name: (getattr(jobs, name), getattr(queries, name.upper()))
                    for name in job_names
                }
            )
    return registry


JOBS_WITH_SQL = _collect_jobs_with_sql()

_CASES = [
    (dataset, name)
    for dataset in ("sample", "tangled", "empty")
    for name in JOBS_WITH_SQL
]
_CASES += [("cramped", name) for name in _SPLITTING_JOBS]


@pytest.fixture(scope="module")
def results_on(request):
    """Return a function that runs all selected jobs on a dataset and caches the results."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    @cache
    def get_results(dataset: str) -> dict[str, Future]:
        job_names = [
            case["name"] for case in selected_cases if case["dataset"] == dataset
        ]
        return request.getfixturevalue(dataset).collect_all(
            {name: JOBS_WITH_SQL[name][0] for name in job_names}
        )

    return get_results


def assert_matches_sql(data, job_name: str, future: Future) -> list[tuple]:
    (dtypes, rows), expected = future.result(), data.duck.execute(
        JOBS_WITH_SQL[job_name][1]
    )
    schema = [
        (column, _DUCKDB_TYPES.get(dtype, dtype.upper())) for column, dtype in dtypes
    ]
    assert schema == [(column[0], str(column[1])) for column in expected.description]
    assert_same_rows(rows, expected.fetchall())
    return rows


@pytest.mark.parametrize(("dataset", "name"), _CASES)
def test_job_matches_reference_sql(request, results_on, dataset, name):
    rows = assert_matches_sql(
        request.getfixturevalue(dataset), name, results_on(dataset)[name]
    )
    assert rows or dataset == "empty", "an empty result proves nothing"
