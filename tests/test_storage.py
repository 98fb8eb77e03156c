"""Schema validation on read, and atomic, idempotent publishing across failures and reruns."""

from pathlib import Path

import pytest

from innledger import cli
from innledger.operators import conflicts
from innledger.operators.changes import append_rows
from innledger.operators.integrity import check_foreign_keys, check_unique
from innledger.plans import amendments, ingestion, integrity, loading
from innledger.schema import CLIENT, TABLES
from innledger.sources.folders import Folder
from innledger.sources.output import OutputFolder
from innledger.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialized,
    replace_materialized,
)
from innledger.sources.tables import (
    InputFolder,
    SchemaMismatchError,
    validate_and_deduplicate,
)
from tests.support.datasets import Dataset, assert_same_rows, tuples
from tests.support.tangled_chain import generate_hotel_chain


def test_schema_mismatch_reports_missing_and_mistyped_columns(hotel, tmp_path):
    mismatched_df = hotel.source["room"].selectExpr(
        "property_id", "int(room_no)", "beds", "deposit"
    )
    mismatched_df.write.parquet(f"{tmp_path}/room.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="room_no is int, expected smallint; nightly_rate is missing",
    ):
        InputFolder(hotel.spark, str(tmp_path)).verify("room")


def test_profiling_registers_tables_as_views(hotel):
    hotel.run(integrity.load_table_profile)
    assert tuples(
        hotel.spark.sql(
            "SELECT count(*) FROM booking JOIN room USING (property_id, room_no)"
        )
    ) == [(8,)]


def test_appended_rows_get_nulls_for_omitted_columns(hotel):
    new_df = hotel.spark.sql(
        "SELECT 'C6' AS client_id, 'Kim' AS first_name, 'Zane' AS last_name"
    )
    client_df = hotel.source["client"]
    assert_same_rows(
        append_rows(client_df, new_df),
        [*tuples(client_df), ("C6", "Kim", "Zane", None)],
    )


def test_replace_materialized_uses_shared_checkpoint_dir_and_deletes_previous_copy(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    df = session.range(1, numPartitions=1)
    for _ in range(3):
        df = replace_materialized(df, df.selectExpr("id + 1 AS id"))
    assert tuples(df) == [(3,)] and str(tmp_path) in df.inputFiles()[0]
    assert len(list(tmp_path.iterdir())) == 1


def test_materialized_batch_is_deleted_on_context_exit(spark):
    with materialized(spark, spark.range(1, numPartitions=1)) as batch_df:
        path = Path(batch_df.inputFiles()[0].removeprefix("file:"))
        assert path.exists()
    assert not path.exists()


def test_publish_is_atomic_across_tables(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.latest("first")
    output.publish({"first": spark.range(1), "second": spark.range(1)})
    failing_df = spark.sql("SELECT int(raise_error('stopped by the test')) AS id")
    with pytest.raises(Exception, match="stopped by the test"):
        output.publish({"first": spark.range(2), "second": failing_df})
    assert output.versions() == [0] and output.latest("first").count() == 1

    output.publish({"first": spark.range(3)}).publish(
        {"first": spark.range(9)}, version=1
    )
    reopened = OutputFolder(spark, str(tmp_path))
    assert (reopened.latest("first").count(), reopened.appended("first").count()) == (
        3,
        4,
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.record_parking, "booking"),
        (loading.month_end_payroll, "payslips"),
        (amendments.adjust_salaries, "staff"),
        (amendments.post_pay_changes, "pay"),
    ],
)
def test_rerun_is_idempotent(tangled, tmp_path, job, table):
    output = OutputFolder(tangled.spark, str(tmp_path))
    tangled.run(job, output.path)
    first_run_rows = tuples(output.latest(table))
    tangled.run(job, output.path)
    assert output.versions() == [0, 1]
    assert_same_rows(output.latest(table), first_run_rows)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingestion.ingest_intake, "staging/booking"),
        (ingestion.append_clients, "client"),
        (ingestion.admit_booking_batch, "booking"),
    ],
)
def test_incremental_load_with_failure_and_rerun_matches_full_load(
    spark, tmp_path_factory, monkeypatch, job, table
):
    def fail_touch(folder, name):
        raise OSError("stopped by the test")

    tables = generate_hotel_chain(seed=2)
    initial = tables | {
        "intake": [row for row in tables["intake"] if row["seq"] < 10**12]
    }
    partial, full = (
        Dataset.write(spark, tmp_path_factory.mktemp("feed"), rows)
        for rows in (initial, tables)
    )
    full_output, incremental_output = (
        OutputFolder(spark, str(tmp_path_factory.mktemp("out"))) for _ in range(2)
    )

    expected = tuples(full.run(job, full_output.path))
    partial.run(job, incremental_output.path)
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patched.setattr(Folder, "touch", fail_touch)
        full.run(job, incremental_output.path)
    full.run(job, incremental_output.path)
    assert_same_rows(full.run(job, incremental_output.path), expected)
    assert_same_rows(
        incremental_output.appended(table), tuples(full_output.appended(table))
    )


def test_loaded_database_passes_every_audit_and_loses_no_rows(tangled, tmp_path):
    output = OutputFolder(tangled.spark, str(tmp_path / "out"))
    tangled.run(loading.load_database, output.path)
    stored = {name: output.latest(name) for name in TABLES}
    for name, table in TABLES.items():
        assert stored[name].count() + output.latest(
            f"quarantine/{name}"
        ).count() == len(tangled.rows(name))
        assert (
            validate_and_deduplicate(stored[name], table).count()
            == stored[name].count()
            > 0
        )
    violations = [
        check_foreign_keys(stored),
        check_unique(stored["client"], CLIENT, CLIENT.also_unique),
        conflicts.room_conflicts(stored["booking"]),
        conflicts.over_capacity(stored["booking"], stored["room"]),
        conflicts.parking_conflicts(stored["parking"], stored["booking"]),
        conflicts.table_conflicts(stored["dining"]),
        conflicts.double_shifts(stored["reception_shift"]),
        conflicts.cleaning_overload(stored["cleaning_shift"]),
    ]
    assert [df.count() for df in violations] == [0] * len(violations)


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (amendments.cascade_rekey_staff, "staff reception_shift cleaning_shift"),
        (
            amendments.cascade_rekey_parents,
            "discount client room promotion booking parking dining cleaning_shift",
        ),
        (
            amendments.delete_unreferenced,
            "staff discount client room promotion booking",
        ),
    ],
)
def test_key_changes_preserve_referential_integrity(tangled, tmp_path, job, names):
    output = OutputFolder(tangled.spark, str(tmp_path))
    tangled.run(job, output.path)
    before = {name: tangled.source[name] for name in TABLES}
    after = before | {name: output.latest(name) for name in names.split()}
    assert any(
        sorted(map(repr, tuples(before[name])))
        != sorted(map(repr, tuples(after[name])))
        for name in TABLES
    )
    assert check_foreign_keys(after).count() <= check_foreign_keys(before).count()
    if job is not amendments.delete_unreferenced:
        assert all(
            after[name].count() == len(tangled.rows(name)) for name in names.split()
        )


def test_cli_passes_options_to_job(hotel, tmp_path, capsys):
    cli.main(["period_revenue", hotel.path, "--period", "2018-09-01..2018-09-07"])
    assert "513.00" in capsys.readouterr().out
    cli.main(
        [
            "load_database",
            hotel.path,
            "--compat",
            "--out-dir",
            f"{tmp_path}/db",
            "--save",
            f"{tmp_path}/summary",
        ]
    )
    assert hotel.spark.read.parquet(f"{tmp_path}/summary").count() == 10
    hotel.spark.catalog.dropTempView("stored_booking")
    cli.main(
        [
            "query_database",
            f"{tmp_path}/db",
            "--sql",
            "SELECT sum(total) FROM stored_booking",
        ]
    )
    assert "5213.87" in capsys.readouterr().out
