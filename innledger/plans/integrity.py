"""Schema integrity checks on the raw tables. Jobs include invalid rows unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession

from innledger.distributed.groups import union_all
from innledger.functions.rules import range_rules, value_list_rules
from innledger.operators import intake, integrity
from innledger.plans.inputs import load_accrued_staff, load_clean_folio
from innledger.schema import BOOKING, CLIENT, REQUEST_TABLES, TABLES
from innledger.sources.output import OutputFolder
from innledger.sources.tables import InputFolder, register_views


def load_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ten tables as views for ad hoc SQL, and return null and distinct counts per column."""
    source = InputFolder(spark, data_dir).verify(*TABLES)
    tables = {name: source[name] for name in TABLES}
    register_views(tables)
    return union_all(
        integrity.profile_table(df, TABLES[name]) for name, df in tables.items()
    )


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reception slots and staff roles that are not among the allowed values."""
    source = InputFolder(spark, data_dir)
    constrained_tables = (table for table in TABLES.values() if value_list_rules(table))
    return union_all(
        integrity.check_domain(source[table.name], table)
        for table in constrained_tables
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns."""
    source = InputFolder(spark, data_dir)
    return union_all(
        integrity.check_not_null(source[name], table) for name, table in TABLES.items()
    )


def check_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside their allowed range."""
    source = InputFolder(spark, data_dir)
    constrained_tables = (table for table in TABLES.values() if range_rules(table))
    return union_all(
        integrity.check_predicates(source[table.name], table)
        for table in constrained_tables
    )


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intake text fields that cannot be cast to their column type, with the reason for each."""
    return intake.check_types(InputFolder(spark, data_dir)["intake"])


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the request tables."""
    source = InputFolder(spark, data_dir)
    return union_all(
        integrity.check_primary_key(source[table.name], table)
        for table in REQUEST_TABLES
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers assigned to multiple clients and duplicate booking IDs within a property."""
    source = InputFolder(spark, data_dir)
    constraints = ((CLIENT, CLIENT.also_unique), (BOOKING, BOOKING.key))
    return union_all(
        integrity.check_unique(source[table.name], table, columns)
        for table, columns in constraints
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row."""
    return integrity.check_foreign_keys(InputFolder(spark, data_dir))


def check_balance_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills and salaries that overflow their column, plus the in-range balances closest to the limit.

    Balances are computed from valid, deduplicated rows only.
    """
    source = InputFolder(spark, data_dir)
    return integrity.check_balance_limits(
        load_clean_folio(source), load_accrued_staff(source)
    )


def integrity_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count invalid, duplicate, orphaned and clean requests per property, and publish the rejected rows."""
    source = InputFolder(spark, data_dir).verify(
        *(table.name for table in REQUEST_TABLES)
    )
    rejected = {
        table.name: integrity.find_rejected_rows(source[table.name], table, source)
        for table in REQUEST_TABLES
    }
    output = OutputFolder(spark, out_dir).publish(rejected)
    return union_all(
        integrity.build_scorecard(source[name], output.latest(name), TABLES[name])
        for name in rejected
    )
