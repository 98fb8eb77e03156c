"""Jobs that load raw requests into stored tables, enforcing all constraints in arrival order.

Each job publishes its tables as one new version of ``out_dir``, with rejected rows under ``quarantine/``.
Each version is computed from the raw tables alone, so reruns are idempotent and never duplicate rows, charges or pay.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.distributed.groups import union_all
from innledger.functions.dates import Period, month_start
from innledger.functions.rules import row_ref
from innledger.operators import payroll, reports
from innledger.operators.admission import AMOUNTS
from innledger.operators.database import Database
from innledger.plans.billing import CHARGES
from innledger.plans.inputs import (
    SEPTEMBER_2018,
    SHIFT_TABLE_NAMES,
    YEAR_2018,
    load_properties,
)
from innledger.policy import HIGH_SPEND_THRESHOLD
from innledger.schema import BOOKING, MASTER_TABLES, TABLES, with_ancestors
from innledger.sources.output import OutputFolder
from innledger.sources.scratch import materialize
from innledger.sources.tables import InputFolder, register_views


def load_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, compat: bool = False
) -> DataFrame:
    """Load all ten tables, price bookings, accrue pay, and return a load summary.

    Registers the views ``stored_<table>`` and ``stored_salary_roster``. With
    ``compat``, discounts and parking follow the legacy rules.
    """
    database = _load_database(InputFolder(spark, data_dir), *TABLES, compat=compat)
    output = OutputFolder(spark, out_dir).publish(database.stored_and_refused(TABLES))
    return database.summary(_open_stored_tables(output))


def query_database(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run ad hoc SQL on the ``stored_*`` views of a database that ``load_database`` published in ``data_dir``."""
    _open_stored_tables(OutputFolder(spark, data_dir))
    return spark.sql(sql)


def load_master_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load staff, offers, clients, rooms and promotions, and return each row's outcome."""
    table_names = [table.name for table in MASTER_TABLES]
    database = _load_database(InputFolder(spark, data_dir), *table_names)
    OutputFolder(spark, out_dir).publish(database.stored_and_refused(table_names))
    return union_all(
        df.select(F.lit(name).alias("table_name"), row_ref(TABLES[name]), "outcome")
        for name, df in database.judged.items()
    )


def record_bookings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate bookings in arrival order, and store the accepted ones with their room charge as the total."""
    return _record_requests(
        InputFolder(spark, data_dir), out_dir, "booking", shown=["booking_id"]
    )


def record_parking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and bill parking requests, rejecting any that would double-book a spot."""
    return _record_requests(
        InputFolder(spark, data_dir),
        out_dir,
        "parking",
        shown=["spot_no", "booking_id"],
    )


def record_parking_compat(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and bill parking using the legacy overlap check, which misses a stay strictly contained in another."""
    return _record_requests(
        InputFolder(spark, data_dir),
        out_dir,
        "parking",
        shown=["spot_no", "booking_id"],
        compat=True,
    )


def record_dining(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and bill dining reservations, requiring more than three hours between those for the same table."""
    return _record_requests(
        InputFolder(spark, data_dir), out_dir, "dining", shown=["booking_id"]
    )


def record_reception_shifts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load reception shifts and accrue their pay, with daily limits of one per slot and one per employee."""
    return _record_requests(
        InputFolder(spark, data_dir), out_dir, "reception_shift", shown=["employee_id"]
    )


def record_cleaning_shifts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load cleaning shifts and accrue their pay, with daily limits of one per room and six per employee."""
    return _record_requests(
        InputFolder(spark, data_dir), out_dir, "cleaning_shift", shown=["employee_id"]
    )


def settle_bills(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a bill for each accepted booking, including its accepted parking and dining charges."""
    bills = _load_database(InputFolder(spark, data_dir), "parking", "dining").bills()
    bills = bills.select(
        *BOOKING.key, "client_id", "room_no", "start_date", "end_date", *CHARGES
    )
    # Front desks query bills by room and dates, so this sort order enables data skipping via Parquet statistics.
    bills = bills.sortWithinPartitions("property_id", "room_no", "start_date")
    return OutputFolder(spark, out_dir).publish({"bills": bills}).latest("bills")


def month_end_payroll(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Close payroll for every month: publish monthly payslips and the staff table with balances reset to zero."""
    source = InputFolder(spark, data_dir)
    database = _load_database(source, *SHIFT_TABLE_NAMES)
    staff = database.admitted("staff")
    shifts = payroll.union_shifts_with_pay(
        {name: database.admitted(name) for name in SHIFT_TABLE_NAMES}
    )
    payroll_tables = {
        "payslips": payroll.monthly_payslips(staff, shifts, _get_opening_month(source)),
        "staff": payroll.reset_balances(staff),
    }
    output = OutputFolder(spark, out_dir).publish(
        payroll_tables, partitions={"payslips": "month"}
    )
    return output.latest("payslips").select(*payroll_tables["payslips"].columns)


def publish_owner_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    revenue_period: Period = YEAR_2018,
    guest_period: Period = SEPTEMBER_2018,
    threshold: float = HIGH_SPEND_THRESHOLD,
) -> DataFrame:
    """Publish the owner reports from accepted rows, and return the summary per property.

    The summary's columns are named after the year in which the revenue period starts and the month
    in which the guest period starts.
    """
    source = InputFolder(spark, data_dir)
    database = _load_database(source, *TABLES)
    bills = materialize(database.bills())
    client = database.admitted("client")
    staff = database.stored("staff")
    report_tables = reports.owner_reports(
        load_properties(source),
        bills,
        client,
        staff,
        revenue_period,
        guest_period,
        threshold,
    )
    return OutputFolder(spark, out_dir).publish(report_tables).latest("summary")


def _load_database(
    source: InputFolder, *table_names: str, compat: bool = False
) -> Database:
    return Database.load(
        source.verify(*with_ancestors(*table_names)), table_names, compat
    )


def _open_stored_tables(output: OutputFolder) -> dict[str, DataFrame]:
    """Return the latest stored tables, registering them and the salary roster as views."""
    tables = {name: output.latest(name) for name in TABLES}
    views = {**tables, "salary_roster": payroll.salary_roster(tables["staff"])}
    register_views({f"stored_{name}": df for name, df in views.items()})
    return tables


def _record_requests(
    source: InputFolder,
    out_dir: str | None,
    table_name: str,
    shown: list[str],
    compat: bool = False,
) -> DataFrame:
    """Publish one request table and the table that holds its balances, and return each request's outcome."""
    database = _load_database(source, table_name, compat=compat)
    balance_table = "staff" if table_name in SHIFT_TABLE_NAMES else "booking"
    tables = {
        balance_table: database.stored(balance_table),
        **database.stored_and_refused([table_name]),
    }
    OutputFolder(source.spark, out_dir).publish(tables)
    return database.judged[table_name].select(
        "seq", "property_id", *shown, "outcome", AMOUNTS[table_name]
    )


def _get_opening_month(source: InputFolder) -> date | None:
    """Return the month of the earliest ``entered_at`` across all shift tables."""
    entry_times = union_all(
        source[name].select("entered_at") for name in SHIFT_TABLE_NAMES
    )
    return (
        entry_times.agg(F.min("entered_at").alias("first"))
        .select(month_start("first"))
        .first()[0]
    )
