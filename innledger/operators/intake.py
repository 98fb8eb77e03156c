"""Parse the intake feed's text rows into typed rows and deduplicate redelivered records."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import first_per_key
from innledger.functions.rules import is_valid
from innledger.functions.text import parse_text, get_parse_error
from innledger.schema import FIELDS, INTAKE, TABLES, Table

_ALL_TABLES = tuple(TABLES.values())


def deduplicate_intake(intake: DataFrame, table: Table | None = None) -> DataFrame:
    """Deduplicate feed rows by ``seq``, optionally filtering to ``table`` first."""
    return first_per_key(
        intake if table is None else intake.where(F.col("table_name") == table.name),
        ["seq"],
    )


def coerce_columns(
    intake: DataFrame, tables: Sequence[Table] = _ALL_TABLES
) -> DataFrame:
    """Add the typed columns of all ``tables`` in a single pass.

    A column is null if its field is missing, null or unparseable, or if the row belongs to another table.
    """
    text_exprs = _field_text_exprs(tables)
    typed_columns = {
        name: parse_text(f"{name}_text", FIELDS[name]) for name in text_exprs
    }
    with_text = intake.selectExpr(
        "*", *(f"{text_expr} AS {name}_text" for name, text_expr in text_exprs.items())
    )
    return with_text.withColumns(typed_columns).select(*intake.columns, *typed_columns)


def validate_rows(
    intake: DataFrame, tables: Sequence[Table] = _ALL_TABLES
) -> DataFrame:
    """Parse the rows, adding the first matching ``outcome`` and the first unparseable column as ``bad_column``.

    The outcomes are unknown_table, bad_shape (``fields`` is null or too long), unreadable, invalid and staged.
    """
    has_valid_shape = _dispatch_by_table(tables, _has_valid_field_count)
    checks = {
        "fits": has_valid_shape,
        "bad_column": F.when(
            has_valid_shape, _dispatch_by_table(tables, _first_unparseable_column)
        ),
        "valid": _dispatch_by_table(tables, is_valid),
    }
    with_checks = coerce_columns(intake, tables).withColumns(checks)
    outcome = """CASE WHEN fits IS NULL THEN 'unknown_table' WHEN NOT fits THEN 'bad_shape'
                      WHEN bad_column IS NOT NULL THEN 'unreadable' WHEN valid THEN 'staged' ELSE 'invalid' END"""
    return with_checks.withColumn("outcome", F.expr(outcome)).drop("fits", "valid")


def get_staged_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Return the parsed, valid rows for ``table``, projected to its columns. Master rows also keep ``seq``."""
    columns = table.columns if table.is_request else ["seq", *table.columns]
    return validated.where(
        f"outcome = 'staged' AND table_name = '{table.name}'"
    ).select(*columns)


def get_quarantined_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw fields and the rejection reason."""
    return validated.where("outcome != 'staged'").select(
        *INTAKE.columns, "outcome", "bad_column"
    )


def check_types(intake: DataFrame) -> DataFrame:
    """Return one row per field that cannot be converted to its column type, with its ``raw_value`` and ``problem``."""
    failed_checks = F.filter(
        _dispatch_by_table(_ALL_TABLES, _build_field_checks),
        lambda check: check.problem.isNotNull(),
    )
    # Use an outer generator so Spark does not evaluate the checks a second time to filter out empty arrays.
    return (
        intake.select("seq", "table_name", F.inline_outer(failed_checks))
        .where("problem IS NOT NULL")
        .distinct()
    )


def _build_field_checks(table: Table) -> Column:
    checks = []
    for position, field in enumerate(table.fields):
        text_expr = f"get(fields, {position})"
        column_name = F.expr(f"'{field.name}' AS column_name")
        raw_value = F.expr(f"{text_expr} AS raw_value")
        checks.append(
            F.struct(
                column_name,
                raw_value,
                get_parse_error(text_expr, field).alias("problem"),
            )
        )
    return F.array(*checks)


def _field_text_exprs(tables: Sequence[Table]) -> dict[str, str]:
    """Map each column name to a SQL expression for its raw text. The field position depends on the row's table."""
    position_cases = defaultdict(list)
    for table in tables:
        for position, field in enumerate(table.fields):
            position_cases[field.name].append(f"WHEN '{table.name}' THEN {position}")
    return {
        name: f"get(fields, CASE table_name {' '.join(cases)} END)"
        for name, cases in position_cases.items()
    }


def _first_unparseable_column(table: Table) -> Column:
    cases = (
        f"WHEN {field.name} IS NULL AND get(fields, {position}) IS NOT NULL THEN '{field.name}'"
        for position, field in enumerate(table.fields)
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def _has_valid_field_count(table: Table) -> Column:
    return F.expr(f"coalesce(array_size(fields) <= {len(table.fields)}, false)")


def _dispatch_by_table(
    tables: Sequence[Table], build_expr: Callable[[Table], Column]
) -> Column:
    """Return the result of ``build_expr`` for each row's target table, or null if it is not in ``tables``."""
    return F.coalesce(
        *(
            F.when(F.expr(f"table_name = '{table.name}'"), build_expr(table))
            for table in tables
        )
    )
