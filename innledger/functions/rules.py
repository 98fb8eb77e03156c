"""Row-level validation rules for a table, as Spark SQL predicates keyed by column name."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from innledger.schema import Table


def not_null_rules(table: Table) -> dict[str, str]:
    """Return not-null predicates for required and conditionally required columns."""
    rules = {}
    for field in table.envelope + table.fields:
        if field.required is True:
            rules[field.name] = f"{field.name} IS NOT NULL"
        elif field.required:
            rules[field.name] = f"{field.name} IS NOT NULL OR NOT ({field.required})"
    return rules


def range_rules(table: Table) -> dict[str, str]:
    return {field.name: field.check for field in table.fields if field.check}


def value_list_rules(table: Table) -> dict[str, str]:
    enum_fields = [field for field in table.fields if field.values]
    return {
        field.name: f"{field.name} IN ({', '.join(map(repr, field.values))})"
        for field in enum_fields
    }


def is_valid(table: Table) -> Column:
    """Return a boolean column that is true if a row passes all of the table's row-level rules.

    The result is never null, because every checked column is also required. It is a plain
    conjunction to allow predicate pushdown to Parquet scans.
    """
    builders = (not_null_rules, range_rules, value_list_rules)
    return F.expr(
        " AND ".join(
            f"({rule})" for builder in builders for rule in builder(table).values()
        )
    )


def key_text(columns: Sequence[str]) -> Column:
    """Concatenate key columns into a readable string, such as ``12/2018-09-07/Sera``."""
    return F.expr(
        "concat_ws('/', " + ", ".join(f"string({column})" for column in columns) + ")"
    )


def row_ref(table: Table) -> Column:
    """Return the row identifier used in reports: ``seq`` if the table has one, otherwise the key."""
    return key_text(["seq"] if table.is_request else table.key).alias("row_ref")
