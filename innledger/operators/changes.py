"""Apply the amendment feed to a table. Functions return a new snapshot and never modify their inputs."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup
from innledger.distributed.running import number_rows
from innledger.distributed.sieve import bloom_split
from innledger.functions.money import money
from innledger.functions.rules import range_rules
from innledger.schema import CLIENT, ROOM, STAFF, Table
from innledger.sources.scratch import materialize_all

APPLIED = "applied"
CLIENT_DETAIL_COLUMNS = ("first_name", "last_name", "offer_code")
MEAL_DETAIL_COLUMNS = ("seats", "price_per_seat")


def get_table_changes(
    amendment: DataFrame,
    table: Table,
    op: str | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return a table's amendments flattened to ``seq``, ``entered_at``, ``op``, the key and the patch ``columns``.

    Redelivered records are not deduplicated. Call ``distinct()`` where duplicates would affect the result.
    """
    condition = f"table_name = '{table.name}'" + (f" AND op = '{op}'" if op else "")
    key_exprs = (
        name if name == "property_id" else f"target.{name}" for name in table.key
    )
    patch_exprs = (
        f"patch.{name} AS {'new_' if name in table.key else ''}{name}"
        for name in columns
    )
    return amendment.where(condition).selectExpr(
        "seq", "entered_at", "op", *key_exprs, *patch_exprs
    )


def split_amendment_candidates(
    tables: Mapping[str, DataFrame],
    amendment: DataFrame,
    by: Mapping[Table, Sequence[str]],
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split each table into possible amendment targets and unaffected rows, using a Bloom filter on the ``by`` keys."""
    candidates, unaffected = {}, {}
    for table, key in by.items():
        candidates[table.name], unaffected[table.name] = bloom_split(
            tables[table.name], get_table_changes(amendment, table).select(*key)
        )
    return materialize_all(candidates), unaffected


def rate_changes(amendment: DataFrame) -> DataFrame:
    """Return the room amendments that set a valid ``nightly_rate``."""
    return get_table_changes(amendment, ROOM, "set", ["nightly_rate"]).where(
        range_rules(ROOM)["nightly_rate"]
    )


def salary_adjustments(amendment: DataFrame) -> DataFrame:
    """Return deduplicated bonuses and deductions, with the amount in ``salary``."""
    return get_table_changes(amendment, STAFF, "add", ["salary"]).distinct()


def latest(column: str) -> Column:
    """Return the non-null value of ``column`` with the highest ``seq`` in each group."""
    return F.expr(f"max_by({column}, seq) FILTER (WHERE {column} IS NOT NULL)")


def append_rows(df: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append ``new_rows`` to ``df``, keeping only the columns of ``df`` and filling missing ones with null."""
    return df.unionByName(new_rows, allowMissingColumns=True).select(*df.columns)


def renumber_after(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Renumber ``new_rows`` in order after the highest ``seq`` in ``stored``, keeping the original as ``source_seq``."""
    max_seq = stored.agg(F.max("seq")).first()[0] or 0
    numbered = number_rows(
        new_rows.withColumn("all", F.lit(True)), ["all"], ["seq"], "place"
    )
    renumbered = numbered.withColumns(
        {"source_seq": F.col("seq"), "seq": F.col("place") + max_seq}
    )
    return renumbered.select(*new_rows.columns, "source_seq")


def update_by_key(
    df: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    column: str,
    mode: Literal["set", "add"],
) -> DataFrame:
    """Update ``column`` by key: ``set`` takes the latest change by ``seq``, and ``add`` adds the sum of all changes.

    Also adds each row's ``changes`` count and ``last_seq``. Null and unmatched changes are
    ignored. Changes are aggregated to one row per key before the join.
    """
    agg_expr, update_expr = {
        "set": (latest(column), F.coalesce("change", column)),
        "add": (F.sum(column), money(f"{column} + coalesce(change, 0)")),
    }[mode]
    changes_by_key = (
        changes.where(f"{column} IS NOT NULL")
        .groupBy(*key)
        .agg(
            agg_expr.alias("change"),
            F.count("*").alias("changes"),
            F.max("seq").alias("last_seq"),
        )
    )
    joined = df.join(changes_by_key, list(key), "left").withColumn(column, update_expr)
    return joined.select(*df.columns, "changes", "last_seq").fillna(0, ["changes"])


def upsert_clients(client: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest non-null value of each client column, setting ``action`` to inserted, updated or unchanged.

    A new client is inserted only if its combined changes provide both a first and a last name.
    """
    patches = changes.dropna(subset="client_id").groupBy("client_id")
    patches = patches.agg(
        *(latest(name).alias(f"new_{name}") for name in CLIENT_DETAIL_COLUMNS)
    )
    merge_exprs = {
        name: f"coalesce(new_{name}, {name})" for name in CLIENT_DETAIL_COLUMNS
    }
    is_unchanged = " AND ".join(
        f"{expr} <=> {name}" for name, expr in merge_exprs.items()
    )
    return (
        client.withColumn("known", F.lit(True))
        .join(patches, list(CLIENT.key), "full")
        .where("known OR new_first_name IS NOT NULL AND new_last_name IS NOT NULL")
        .selectExpr(
            "client_id",
            *(f"{expr} AS {name}" for name, expr in merge_exprs.items()),
            f"CASE WHEN known IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS action",
        )
    )


def classify_changes(
    df: DataFrame, amendment: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return the deduplicated amendments to ``df``, with the original ``row`` as a struct and an ``outcome``.

    A set overwrites ``columns`` with its non-null values and a delete removes the row permanently. The
    outcome is unknown_op, no_target, invalid (a set that would violate a constraint) or applied. Only
    a row's first delete affects later outcomes, so the feed does not have to be replayed in order.
    """
    changes = get_table_changes(amendment, table, columns=columns)
    deletes = (
        changes.where("op = 'delete'")
        .groupBy(*table.key)
        .agg(F.min("seq").alias("deleted_at"))
    )
    targets = df.select(*table.key, F.struct(*df.columns).alias("row")).join(
        deletes, list(table.key), "left"
    )
    valid_condition = (
        " AND ".join(
            f"({rule})" for name, rule in range_rules(table).items() if name in columns
        )
        or "true"
    )
    outcome = f"""CASE WHEN op NOT IN ('set', 'delete') THEN 'unknown_op'
                       WHEN row IS NULL OR seq > deleted_at THEN 'no_target'
                       WHEN op = 'set' AND NOT ({valid_condition}) THEN 'invalid' ELSE '{APPLIED}' END"""
    return (
        lookup(changes.distinct(), targets, table.key)
        .withColumn("outcome", F.expr(outcome))
        .drop("deleted_at")
    )


def merge_changes(
    df: DataFrame, classified: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Merge the applied updates and deletes from ``classified`` into ``df``, adding an ``updates`` count per row."""
    net_changes = (
        classified.where(F.col("outcome") == APPLIED)
        .groupBy(*table.key)
        .agg(
            F.count("*").alias("updates"),
            F.expr("bool_or(op = 'delete') AS deleted"),
            *(latest(name).alias(f"new_{name}") for name in columns),
        )
    )
    return (
        df.join(net_changes, list(table.key), "left")
        .where("deleted IS NOT TRUE")
        .withColumns({name: F.coalesce(f"new_{name}", name) for name in columns})
        .select(*df.columns, "updates")
        .fillna(0, ["updates"])
    )
