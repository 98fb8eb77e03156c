"""Data quality checks for schema constraints. Every check covers all rows, valid or not."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup, union_all
from innledger.distributed.sieve import bloom_prefilter, bloom_split
from innledger.functions.money import money
from innledger.functions.rules import (
    is_valid,
    key_text,
    not_null_rules,
    range_rules,
    row_ref,
    value_list_rules,
)
from innledger.policy import BALANCE_LIMITS
from innledger.schema import (
    BOOKING,
    PARENT_TABLES,
    TABLES,
    IS_SHIFT_WORKER,
    ForeignKey,
    Table,
)
from innledger.sources.scratch import materialize, materialize_all, release

STORED_SINCE_COLUMN = "stored_since"


def check_domain(rows: DataFrame, table: Table) -> DataFrame:
    """Report values not allowed in their column as ``bad_value``. Case- and whitespace-sensitive; nulls pass."""
    return _find_violations(rows, table, value_list_rules(table)).drop("column_name")


def check_not_null(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row for each null in a required column."""
    return _find_violations(rows, table, not_null_rules(table)).drop("bad_value")


def check_predicates(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row for each failed range check. Nulls pass."""
    return _find_violations(rows, table, range_rules(table)).drop("bad_value")


def check_unique(rows: DataFrame, table: Table, columns: Sequence[str]) -> DataFrame:
    """Return duplicate values of ``columns`` with their count, ``n_rows``. Nulls are not treated as duplicates."""
    return _find_duplicates(rows, table, columns, {})


def check_primary_key(rows: DataFrame, table: Table) -> DataFrame:
    """Return primary keys duplicated across requests, with their ``n_rows`` and ``first_seq``.

    A booking's primary key is its room and dates; its code is covered by ``check_unique``.
    """
    return _find_duplicates(
        rows, table, table.also_unique or table.key, {"first_seq": "min(seq)"}
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each non-null foreign key with no parent row, across all tables, as ``missing_value``.

    Each table is scanned once for all its foreign keys, and a single join matches them to all parent keys.
    """
    references = union_all(
        _explode_foreign_keys(tables[name], table)
        for name, table in TABLES.items()
        if table.links
    )
    keys = union_all(
        _get_distinct_keys(tables[parent.name], parent).selectExpr(
            *_parent_key_exprs(parent, {name: name for name in parent.key})
        )
        for parent in PARENT_TABLES
    )
    # Avoid an anti join: the optimizer would push it into the union and rescan all parent keys for each table.
    orphans = lookup(
        references, keys.withColumn("found", F.lit(True)), keys.columns
    ).where("found IS NULL")
    return orphans.selectExpr(
        "table_name", "row_ref", "column_name", "code AS missing_value"
    )


def check_balance_limits(folio: DataFrame, staff: DataFrame) -> DataFrame:
    """Return bills and salaries whose ``balance`` overflows the schema, plus the largest in-range one of each kind.

    Computed amounts have no upper limit here. A negative ``headroom`` marks values that a database with the
    declared types would reject, and the other rows show how close the remaining balances are to the limit.
    """
    bills = folio.select(
        F.lit("bill").alias("kind"), key_text(BOOKING.key).alias("account"), "total"
    )
    salaries = staff.where(IS_SHIFT_WORKER).selectExpr(
        "role AS kind", "employee_id AS account", "salary AS balance"
    )
    limits = ", ".join(f"'{kind}', {limit}" for kind, limit in BALANCE_LIMITS.items())
    rank_expr = "row_number() OVER (PARTITION BY kind, IF(headroom < 0, account, NULL) ORDER BY headroom, account)"
    return (
        union_all([bills.withColumnRenamed("total", "balance"), salaries])
        .withColumn("headroom", money(f"map({limits})[kind] - balance"))
        .withColumn("place", F.expr(rank_expr))
        .where("place = 1")
        .drop("place")
    )


def follow_links(
    rows: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    join: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Join rows to their parents and add an ``orphan`` flag, true if any foreign key is unmatched.

    Each parent must have unique keys. Its non-key columns are also added to the rows. A parent row
    with a non-null ``STORED_SINCE_COLUMN`` only matches rows with a higher ``seq``.
    """
    orphan_conditions, match_flags = [], []
    for fk in table.links:
        parent, join_key = _get_referenceable_rows(fk, parents[fk.parent])
        match_flags.append(f"has_{fk.column}")
        is_visible = (
            F.expr(f"nvl({STORED_SINCE_COLUMN} < seq, true)")
            if STORED_SINCE_COLUMN in parent.columns
            else None
        )
        rows = join(
            rows,
            parent.withColumn(match_flags[-1], F.lit(True)),
            join_key,
            condition=is_visible,
        ).drop(STORED_SINCE_COLUMN)
        orphan_conditions.append(f"{fk.is_set} AND {match_flags[-1]} IS NULL")
    return rows.withColumn(
        "orphan", F.expr(" OR ".join(orphan_conditions) or "false")
    ).drop(*match_flags)


def follow_notable_links(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply ``follow_links`` to a large table that is cheap to scan and whose parents rarely have non-key values.

    Distinct foreign key values are looked up first. Only rows whose parent is missing or has a non-null
    value outside its key are then joined; the others avoid the shuffle.
    """
    keys_to_join = {}
    for fk in table.links:
        parent, key = _get_referenceable_rows(fk, parents[fk.parent])
        key_only_parents = parent.where(
            " AND ".join(
                f"{name} IS NULL" for name in parent.columns if name not in key
            )
            or "true"
        )
        keys_to_join[fk.column] = (
            rows.where(fk.is_set)
            .select(*key)
            .distinct()
            .join(key_only_parents, key, "left_anti")
        )
    candidates, passthrough = bloom_split(rows, *materialize_all(keys_to_join).values())
    candidates = materialize(candidates)

    def join_prefiltered(
        child: DataFrame, parent: DataFrame, key: Sequence[str], **options
    ) -> DataFrame:
        return lookup(
            child, bloom_prefilter(parent, candidates.select(*key)), key, **options
        )

    joined = materialize(follow_links(candidates, table, parents, join_prefiltered))
    release(candidates)
    return union_all([joined, passthrough.withColumn("orphan", F.lit(False))])


def _get_referenceable_rows(
    fk: ForeignKey, parent: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the parent rows ``fk`` may reference, with key columns renamed to match the child, and the join key."""
    renames = {name: source for name, source in fk.parent_key.items() if name != "role"}
    if fk.role:
        parent = parent.where(F.col("role") == fk.role).drop("role")
    return parent.withColumnsRenamed(renames), list(renames.values())


def select_parent_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Select column expressions from a parent for ``follow_links``, keeping ``STORED_SINCE_COLUMN`` if present."""
    return rows.selectExpr(*columns, *{STORED_SINCE_COLUMN}.intersection(rows.columns))


def find_rejected_rows(
    rows: DataFrame, table: Table, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return requests that fail a check, with the first matching ``category``: invalid, repeated or orphaned."""
    duplicate_keys = (
        rows.where(is_valid(table))
        .groupBy(*table.key)
        .agg(F.min("seq").alias("first_seq"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    parents = {
        fk.parent: _get_distinct_keys(tables[fk.parent], TABLES[fk.parent])
        for fk in table.links
    }
    category = (
        F.when(~is_valid(table), "invalid")
        .when(F.expr("seq > first_seq"), "repeated")
        .when(F.col("orphan"), "orphaned")
    )
    joined = follow_links(lookup(rows, duplicate_keys, table.key), table, parents)
    return joined.select(*rows.columns, category.alias("category")).where(
        "category IS NOT NULL"
    )


def build_scorecard(rows: DataFrame, rejected: DataFrame, table: Table) -> DataFrame:
    """Count total rows, rows in each ``find_rejected_rows`` category, and ``clean`` rows per property."""
    combined = union_all(
        [rows.select("property_id"), rejected.select("property_id", "category")]
    )
    return combined.groupBy(F.lit(table.name).alias("table_name"), "property_id").agg(
        F.expr("count_if(category IS NULL) AS n_rows"),
        *(
            F.expr(f"count_if(category = '{name}') AS {name}")
            for name in ("invalid", "repeated", "orphaned")
        ),
        F.expr("count_if(category IS NULL) - count(category) AS clean"),
    )


def profile_table(rows: DataFrame, table: Table) -> DataFrame:
    """Compute ``n_rows``, ``n_nulls`` and the exact ``n_distinct`` for each column in a single table scan."""
    stats_sql = ", ".join(
        f"named_struct('column_name', '{name}', 'n_rows', count(*), "
        f"'n_nulls', count(*) - count({name}), 'n_distinct', count(DISTINCT {name}))"
        for name in table.columns
    )
    summary = rows.selectExpr(f"array({stats_sql}) AS counts")
    return summary.selectExpr(f"'{table.name}' AS table_name", "inline(counts)")


def _get_distinct_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Return the table's distinct keys. Only request tables need deduplication."""
    keys = rows.select(*table.key)
    return keys.distinct() if table.is_request else keys


def _find_violations(
    rows: DataFrame, table: Table, rules: Mapping[str, str]
) -> DataFrame:
    """Return one row per rule violation in a single scan. Only failing rows are unpivoted."""
    rules = rules or {table.key[0]: "true"}
    stack_args = ", ".join(
        f"'{name}', string({name}), NOT ({rule})" for name, rule in rules.items()
    )
    unpivot_expr = F.expr(
        f"stack({len(rules)}, {stack_args}) AS (column_name, bad_value, broken)"
    )
    failing_rows = rows.where(" OR ".join(f"NOT ({rule})" for rule in rules.values()))
    rule_results = failing_rows.select(
        F.lit(table.name).alias("table_name"), row_ref(table), unpivot_expr
    )
    return rule_results.where("broken").drop("broken")


def _find_duplicates(
    rows: DataFrame, table: Table, columns: Sequence[str], extra_aggs: Mapping[str, str]
) -> DataFrame:
    aggs = {"n_rows": "count(*)", **extra_aggs}
    return (
        rows.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        .groupBy(*columns)
        .agg(*(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in aggs.items()))
        .where("n_rows > 1")
        .select(
            F.lit(table.name).alias("table_name"),
            key_text(columns).alias("key_text"),
            *aggs,
        )
    )


def _explode_foreign_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per non-null foreign key, with the columns from ``_parent_key_exprs``."""
    fk_structs = ", ".join(
        f"struct({fk.is_set} AS is_set, '{fk.column}' AS column_name, "
        f"{', '.join(_parent_key_exprs(TABLES[fk.parent], fk.parent_key))})"
        for fk in table.links
    )
    exploded = rows.select(
        row_ref(table),
        F.lit(table.name).alias("table_name"),
        F.expr(f"inline(array({fk_structs}))"),
    )
    return exploded.where("is_set").drop("is_set")


def _parent_key_exprs(parent: Table, key: Mapping[str, str]) -> list[str]:
    """Build expressions that normalize any parent key to three columns. ``scope`` is the code's property or role."""
    scope = next((source for name, source in key.items() if name != parent.code), "''")
    return [
        f"'{parent.name}' AS parent",
        f"string({scope}) AS scope",
        f"string({key[parent.code]}) AS code",
    ]
