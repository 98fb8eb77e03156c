"""Payroll calculations. Shift pay always goes to the assignee; substitutes are recorded but never paid.

Inputs are valid rows with unique keys. ``shifts`` is the output of ``union_shifts_with_pay``.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup, union_all
from innledger.functions.dates import month_start
from innledger.functions.money import money, sum_money
from innledger.policy import SHIFT_HOURS, SHIFT_ROLE
from innledger.schema import STAFF, IS_SHIFT_WORKER

_PAYEE_KEY = list(STAFF.key)


def shift_pay(table_name: str) -> Column:
    """Return the pay for one row of a shift table: six hours for reception, or one hour per room cleaned."""
    return money(f"rate * {SHIFT_HOURS[table_name]}")


def union_shifts_with_pay(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the given shift tables, adding each shift's ``role`` and ``pay``."""
    return union_all(
        rows.withColumns({"role": F.lit(SHIFT_ROLE[name]), "pay": shift_pay(name)})
        for name, rows in tables.items()
    )


def accrue_pay(staff: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return every staff row with the pay for its ``shifts`` added to its ``salary``."""
    earnings = shifts.groupBy(*_PAYEE_KEY).agg(
        F.count("*").alias("shifts"), F.sum("pay").alias("earned")
    )
    accrued = staff.join(earnings, _PAYEE_KEY, "left").fillna(0, ["shifts", "earned"])
    return accrued.withColumn("salary", money("salary + earned")).drop("earned")


def reception_pay(
    staff: DataFrame, reception_shift: DataFrame, after_seq: int | None = None
) -> DataFrame:
    """Compute each receptionist's ``shifts`` and ``salary``. Shifts up to ``after_seq`` count as already paid."""
    return _compute_role_pay(staff, "reception_shift", reception_shift, after_seq)


def cleaning_pay(
    staff: DataFrame, cleaning_shift: DataFrame, after_seq: int | None = None
) -> DataFrame:
    """Compute each cleaner's ``rooms`` and ``salary``. Shifts up to ``after_seq`` count as already paid."""
    return _compute_role_pay(
        staff, "cleaning_shift", cleaning_shift, after_seq
    ).withColumnRenamed("shifts", "rooms")


def salary_roster(staff: DataFrame) -> DataFrame:
    """List receptionists' and cleaners' names and salaries, sorted by last name and deduplicated on name and salary."""
    roster = (
        staff.where(IS_SHIFT_WORKER)
        .select("first_name", "last_name", "salary")
        .distinct()
    )
    return roster.orderBy("last_name", "first_name", "salary")


def team_payroll(staff: DataFrame) -> DataFrame:
    """Return each manager with the headcounts and total salary of their direct reports."""
    managers = staff.where("role = 'manager'").select(
        F.col("employee_id").alias("manager_id"),
        money("salary").alias("manager_salary"),
    )
    teams = (
        staff.where(IS_SHIFT_WORKER)
        .groupBy("manager_id")
        .agg(
            F.expr("count_if(role = 'cleaner') AS cleaners"),
            F.expr("count_if(role = 'receptionist') AS receptionists"),
            sum_money("salary").alias("team_salary"),
        )
    )
    return managers.join(teams, "manager_id", "left").fillna(0)


def payroll_reset(
    staff: DataFrame, shifts: DataFrame, reset_at: datetime, accrued: bool = False
) -> DataFrame:
    """Apply a month-end reset: ``paid_out`` is the balance at the reset and ``salary`` is the pay accrued since.

    Shifts are attributed by entry time, not by the date worked. Fixed salaries are unchanged.
    Set ``accrued`` if the input salaries already include the pay for all the shifts.
    """
    before_reset = f"entered_at < TIMESTAMP_NTZ '{reset_at.isoformat()}'"
    earnings = shifts.groupBy(*_PAYEE_KEY).agg(
        sum_money(f"IF({before_reset}, pay, NULL)").alias("earned_before"),
        sum_money(f"IF({before_reset}, NULL, pay)").alias("earned_after"),
    )
    amount_due = (
        "salary - coalesce(earned_after, 0)"
        if accrued
        else "salary + coalesce(earned_before, 0)"
    )
    balances = {
        "paid_out": money(f"IF({IS_SHIFT_WORKER}, {amount_due}, 0)"),
        "salary": money(f"IF({IS_SHIFT_WORKER}, coalesce(earned_after, 0), salary)"),
    }
    return (
        staff.join(earnings, _PAYEE_KEY, "left")
        .withColumns(balances)
        .drop("earned_before", "earned_after")
    )


def reset_balances(staff: DataFrame) -> DataFrame:
    """Reset cleaners' and receptionists' salaries to 0 after a full payout. Managers are unchanged."""
    return staff.withColumn("salary", money(f"IF({IS_SHIFT_WORKER}, 0, salary)"))


def monthly_payslips(
    staff: DataFrame, shifts: DataFrame, opening_month: date | None
) -> DataFrame:
    """Compute the amount ``paid`` to each cleaner and receptionist for each month in which shifts were entered.

    Opening balances are paid in ``opening_month``, so everyone has a payslip for that month.
    """
    shift_workers = staff.where(IS_SHIFT_WORKER)
    opening_balances = shift_workers.selectExpr(
        *_PAYEE_KEY, "0L AS shifts", "salary AS pay"
    )
    opening_balances = opening_balances.withColumn(
        "month", F.lit(opening_month).cast("date")
    )
    earnings = lookup(
        shifts, shift_workers.select(*_PAYEE_KEY), _PAYEE_KEY, "left_semi"
    )
    earnings = earnings.select(
        *_PAYEE_KEY,
        F.expr("1L AS shifts"),
        "pay",
        month_start("entered_at").alias("month"),
    )
    return (
        opening_balances.unionByName(earnings)
        .groupBy(*_PAYEE_KEY, "month")
        .agg(F.sum("shifts").alias("shifts"), sum_money("pay").alias("paid"))
    )


def substitute_balance(shifts: DataFrame) -> DataFrame:
    """Count shifts ``handed_over`` and ``covered`` per employee and role, with the net value of unpaid work."""
    unpivot_expr = (
        "stack(2, employee_id, false, substitute_id, true) AS (employee_id, stood_in)"
    )
    return (
        shifts.where("substitute_id != employee_id")
        .selectExpr("role", "pay", unpivot_expr)
        .groupBy(*_PAYEE_KEY)
        .agg(
            F.expr("count_if(NOT stood_in) AS handed_over"),
            F.count_if("stood_in").alias("covered"),
            sum_money("IF(stood_in, pay, -pay)").alias("net_unpaid"),
        )
    )


def _compute_role_pay(
    staff: DataFrame, table_name: str, rows: DataFrame, after_seq: int | None
) -> DataFrame:
    unpaid = rows if after_seq is None else rows.where(F.col("seq") > after_seq)
    role_staff = staff.where(F.col("role") == SHIFT_ROLE[table_name])
    return accrue_pay(role_staff, union_shifts_with_pay({table_name: unpaid})).select(
        "employee_id", "shifts", "salary"
    )
