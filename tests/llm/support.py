"""Helpers for building small test DataFrames and running the corpus operators' SQL queries."""

import duckdb

# Inputs every operator must handle: null, empty, whitespace-only, no letters, special characters and very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34",
    "\x00",
    "é😀\u0301\u2028中文",
    "a" * 200_000,
    "word and another " * 20_000,
]

# Names that can collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "Score",
    "spans",
    "count",
    "token",
    "cell",
    "address",
    "node",
    "size",
    "_result0",
    "with.dot",
)


def documents(spark, texts):
    """Create a DataFrame of ``doc_id`` and ``text``, with IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_other_columns(result_df, *replaced_cols):
    """Return whether column names are unique and the conflicting columns, except ``replaced_cols``, are unchanged."""
    row = result_df.first()
    names = [name.lower() for name in result_df.columns]
    return len(set(names)) == len(names) and all(
        row[name] == "mine" for name in CONFLICTING_COLUMNS if name not in replaced_cols
    )


def column(df, name, key="doc_id"):
    return [
        row[name]
        for row in sorted(df.select(key, name).collect(), key=lambda row: row[key])
    ]


def as_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def run_duckdb_query(sql, table_name, df):
    """Run ``sql`` in DuckDB with ``df`` registered as ``table_name`` and return the rows as sorted tuples."""
    with duckdb.connect() as connection:
        connection.register(table_name, df.toArrow())
        return sorted(
            (
                tuple(row.values())
                for row in connection.sql(sql).to_arrow_table().to_pylist()
            ),
            key=repr,
        )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
