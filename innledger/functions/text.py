"""Parse typed values from text submitted by desks. Invalid input yields null instead of an error.

Spark's casts accept more than the supported formats (exponents, tabs, non-ASCII digits), so text is
validated against a regex before casting. Text arguments are column names or Spark SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from innledger.schema import Field

# Accepted formats, e.g. 7-Sep-2018, 8:30, -12 and 37.505. Leading and trailing spaces are allowed.
_TYPE_PATTERNS = {
    "date": "[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}",
    "time": "([01]?[0-9]|2[0-3]):[0-5][0-9]",
    "smallint": "[+-]?[0-9]+",
    "decimal": "[+-]?[0-9]+([.][0-9]+)?",
}


def parse_text(text: str, field: Field) -> Column:
    """Parse ``text`` as the field's type. Return null if it is malformed, too long or out of range."""
    return F.expr(
        f"IF({_is_well_formed_sql(text, field)}, {_try_cast_sql(text, field)}, NULL)"
    )


def get_parse_error(text: str, field: Field) -> Column:
    """Return the error code (too_long, out_of_range or malformed), or null if ``text`` is valid or null."""
    format_error = "too_long" if field.type == "string" else "malformed"
    cast_error = "malformed" if field.type == "date" else "out_of_range"
    return F.expr(
        f"""CASE WHEN {text} IS NULL THEN NULL WHEN NOT {_is_well_formed_sql(text, field)} THEN '{format_error}'
                 WHEN {_try_cast_sql(text, field)} IS NULL THEN '{cast_error}' END"""
    )


def _is_well_formed_sql(text: str, field: Field) -> str:
    if field.type == "string":
        return f"(length(rtrim({text})) <= {field.max_length})"
    pattern = _TYPE_PATTERNS[field.type.partition("(")[0]]
    return rf"regexp_like({text}, r'\A *{pattern} *\z')"


def _try_cast_sql(text: str, field: Field) -> str:
    if field.type == "string":
        return f"rtrim({text})"
    if field.type == "date":
        return f"try_to_date(trim({text}), 'd-MMM-yyyy')"
    if field.type == "time":
        hours, minutes = (
            f"try_cast(substring_index({text}, ':', {index}) AS int)"
            for index in (1, -1)
        )
        return f"({hours} * 3600 + {minutes} * 60)"
    return f"try_cast({text} AS {field.type})"
