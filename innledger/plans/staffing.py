"""Payroll and rota jobs over a snapshot of the cleaned tables. Input shifts are not checked against daily limits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.functions.dates import Period
from innledger.functions.rules import is_valid
from innledger.operators import payroll, rota
from innledger.operators.changes import append_rows
from innledger.plans.inputs import (
    SEPTEMBER_2018,
    load_accrued_staff,
    load_clean_shifts,
    load_clean_tables,
)
from innledger.schema import IS_SALARIED, STAFF
from innledger.sources.output import OutputFolder
from innledger.sources.tables import InputFolder, register_views


def reception_pay(
    spark: SparkSession, data_dir: str, after_seq: int | None = None
) -> DataFrame:
    """Compute each receptionist's opening salary plus six hours' pay per reception shift."""
    source = InputFolder(spark, data_dir)
    return payroll.reception_pay(
        source.kept("staff"), source.kept("reception_shift"), after_seq
    )


def cleaning_pay(
    spark: SparkSession, data_dir: str, after_seq: int | None = None
) -> DataFrame:
    """Compute each cleaner's opening salary plus one hour's pay per room."""
    source = InputFolder(spark, data_dir)
    return payroll.cleaning_pay(
        source.kept("staff"), source.kept("cleaning_shift"), after_seq
    )


def salary_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List receptionists and cleaners by last name with their accrued pay, and register the ``salary_roster`` view."""
    roster_df = payroll.salary_roster(load_accrued_staff(InputFolder(spark, data_dir)))
    register_views({"salary_roster": roster_df})
    return roster_df


def team_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headcount and accrued pay of each manager's team."""
    return payroll.team_payroll(load_accrued_staff(InputFolder(spark, data_dir)))


def payroll_reset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reset_at: datetime = datetime(2018, 10, 1),
) -> DataFrame:
    """Run the month-end payout for cleaners and receptionists, and publish the staff table with pay accrued since.

    Invalid rows in a raw staff table are written unchanged and excluded from the payout.
    """
    source = InputFolder(spark, data_dir).verify(
        "staff", "reception_shift", "cleaning_shift"
    )
    is_posted = source.has_posted("staff")
    is_payable = F.lit(True) if is_posted else is_valid(STAFF)
    staff_df = payroll.payroll_reset(
        source["staff"].where(is_payable),
        load_clean_shifts(source),
        reset_at,
        is_posted,
    )
    staff_df = append_rows(staff_df, source["staff"].where(~is_payable))
    published_df = (
        OutputFolder(spark, out_dir).publish({"staff": staff_df}).latest("staff")
    )
    return published_df.where(f"{IS_SALARIED} AND paid_out IS NOT NULL").select(
        *STAFF.key, "paid_out", "salary"
    )


def substitute_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's shifts covered and handed over, and the net unpaid amount."""
    return payroll.substitute_balance(load_clean_shifts(InputFolder(spark, data_dir)))


def cover_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employees who substitute for each other, directly or transitively, into connected components."""
    source = InputFolder(spark, data_dir)
    return rota.cover_pools(source.kept("staff"), load_clean_shifts(source))


def reception_rota(
    spark: SparkSession,
    data_dir: str,
    period: Period = SEPTEMBER_2018,
    employee_id: str | None = None,
) -> DataFrame:
    """Return the reception shifts within ``period``, optionally filtered by ``employee_id``."""
    return rota.reception_rota(
        InputFolder(spark, data_dir).kept("reception_shift"), period, employee_id
    )


def cleaning_workload(
    spark: SparkSession,
    data_dir: str,
    period: Period = SEPTEMBER_2018,
    employee_id: str | None = None,
) -> DataFrame:
    """Count rooms cleaned per cleaner per day within ``period``, optionally filtered by ``employee_id``."""
    return rota.cleaning_workload(
        InputFolder(spark, data_dir).kept("cleaning_shift"), period, employee_id
    )


def reception_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a property's reception is unstaffed."""
    return rota.reception_gaps(InputFolder(spark, data_dir).kept("reception_shift"))


def plan_cleaning_rota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cleaner to each room at checkout, balancing workloads within the daily limit."""
    return rota.plan_cleaning_rota(
        **load_clean_tables(
            InputFolder(spark, data_dir), "booking", "cleaning_shift", "staff"
        )
    )
