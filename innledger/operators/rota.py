"""Staff scheduling. Inputs must be valid rows with unique keys; shifts are attributed to their assignee.

Key uniqueness bounds every group size: each property has four reception slots per day, and at most
one cleaning or checkout per room per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innledger.distributed.components import connected_components
from innledger.distributed.groups import lookup
from innledger.functions.dates import Period, month_start
from innledger.policy import RECEPTION_SLOTS, SHIFT_HOURS, MAX_SHIFTS_PER_DAY
from innledger.schema import STAFF


def reception_rota(
    reception_shift: DataFrame, period: Period, employee_id: str | None = None
) -> DataFrame:
    """Return the reception shifts in the period, optionally filtered to one employee."""
    return _filter_shifts(reception_shift, period, employee_id).select(
        "employee_id", "property_id", "shift_date", "slot"
    )


def cleaning_workload(
    cleaning_shift: DataFrame, period: Period, employee_id: str | None = None
) -> DataFrame:
    """Count ``rooms_cleaned`` per employee and shift date in the period, optionally filtered to one employee."""
    by_day = _filter_shifts(cleaning_shift, period, employee_id).groupBy(
        "employee_id", "shift_date"
    )
    return by_day.agg(F.count("*").alias("rooms_cleaned"))


def reception_gaps(reception_shift: DataFrame) -> DataFrame:
    """Find runs of unstaffed reception slots from each property's first scheduled day through its last."""
    slots_per_day = len(RECEPTION_SLOTS)
    slots_expr = f"array{RECEPTION_SLOTS}"
    slot_index_expr = f"unix_date(shift_date) * {slots_per_day}L + array_position({slots_expr}, slot) - 1 AS turn"
    window_spec = Window.partitionBy("property_id").orderBy("turn")
    # Each shift closes the preceding gap. The last shift also opens a trailing gap to the end of its day.
    day_start_expr = f"turn - pmod(turn, {slots_per_day})"
    gaps_expr = f"""stack(2, coalesce(turn_before + 1, {day_start_expr}), turn,
                        turn + 1, IF(turn_after IS NULL, {day_start_expr} + {slots_per_day}, NULL)) AS (opens, closes)"""
    return (
        reception_shift.selectExpr("property_id", slot_index_expr)
        .withColumns(
            {
                "turn_before": F.lag("turn").over(window_spec),
                "turn_after": F.lead("turn").over(window_spec),
            }
        )
        .selectExpr("property_id", gaps_expr)
        .where("opens < closes")
        .selectExpr(
            "property_id",
            f"date_from_unix_date(int(floor(opens / {slots_per_day}))) AS first_date",
            f"get({slots_expr}, int(pmod(opens, {slots_per_day}))) AS first_slot",
            f"(closes - opens) * {SHIFT_HOURS['reception_shift']} AS hours",
        )
    )


def plan_cleaning_rota(
    booking: DataFrame,
    cleaning_shift: DataFrame,
    staff: DataFrame,
    max_rooms: int = MAX_SHIFTS_PER_DAY["cleaning_shift"],
) -> DataFrame:
    """Assign each day's checkout rooms round-robin to the cleaners working at the property that month.

    The starting cleaner rotates daily so that leftover rooms do not always go to the same person.
    Rooms beyond the limit of ``max_rooms`` per cleaner get a null ``employee_id``.
    """
    crew_key = ["property_id", "month"]
    monthly_staff = cleaning_shift.select(
        "property_id", month_start("shift_date").alias("month"), "employee_id"
    ).distinct()
    crew = lookup(
        monthly_staff,
        staff.where("role = 'cleaner'").select("employee_id"),
        ["employee_id"],
        "inner",
    )
    crew_sizes = crew.groupBy(*crew_key).agg(F.count("*").alias("crew_size"))
    indexed_crew = crew.withColumn(
        "seat",
        F.row_number().over(Window.partitionBy(*crew_key).orderBy("employee_id")) - 1,
    )

    checkout_rooms = booking.selectExpr(
        "property_id", "end_date AS shift_date", "room_no"
    ).distinct()
    room_rank = F.row_number().over(
        Window.partitionBy("property_id", "shift_date").orderBy("room_no")
    )
    cleaner_index_expr = f"IF(turn <= crew_size * {max_rooms:d}, int(pmod(turn + unix_date(shift_date), crew_size)), -turn)"
    return (
        checkout_rooms.withColumns(
            {"turn": room_rank, "month": month_start("shift_date")}
        )
        .join(crew_sizes, crew_key, "left")
        .withColumn("seat", F.expr(cleaner_index_expr))
        .join(indexed_crew, [*crew_key, "seat"], "left")
        .selectExpr(
            "property_id",
            "shift_date",
            "room_no",
            "coalesce(crew_size, 0) AS crew_size",
            "employee_id",
        )
    )


def cover_pools(staff: DataFrame, shifts: DataFrame) -> DataFrame:
    """Find the connected components of the shift substitution graph, each identified by its lowest employee ID.

    ``shifts`` is the output of ``union_shifts_with_pay``. Both employees must have the shift's role.
    """
    edges = shifts.where("substitute_id != employee_id").selectExpr(
        "role", "employee_id AS a", "substitute_id AS b"
    )
    edges = edges.distinct()
    for endpoint in ("a", "b"):
        edges = lookup(
            edges,
            staff.select(*STAFF.key).withColumnRenamed("employee_id", endpoint),
            [endpoint, "role"],
            "inner",
        )
    return connected_components(edges).selectExpr(
        "node AS employee_id", "component AS pool_id", "size AS pool_size"
    )


def _filter_shifts(
    shifts: DataFrame, period: Period, employee_id: str | None
) -> DataFrame:
    period_shifts = shifts.where(period.holds("shift_date"))
    return (
        period_shifts
        if employee_id is None
        else period_shifts.where(F.col("employee_id") == employee_id)
    )
