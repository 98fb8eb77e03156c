"""Update and delete parent keys while preserving referential integrity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import first_per_key, lookup, union_all
from innledger.distributed.sieve import bloom_prefilter, bloom_split
from innledger.functions.rules import row_ref
from innledger.operators.changes import get_table_changes
from innledger.schema import TABLES, Table, get_foreign_keys_to


def build_rekey_mapping(
    rows: DataFrame, amendment: DataFrame, parent: Table
) -> DataFrame:
    """Return a table's requested ``old_code`` to ``new_code`` changes that can be applied together.

    The old code must exist and the new one must not. Requests are deduplicated by old code, then by new
    code, keeping the first. Each row includes its ``seq``, and its ``property_id`` if codes are per property.
    """
    scope = _get_scope_columns(parent)
    requests = get_table_changes(amendment, parent, "rekey", [parent.code])
    requests = requests.selectExpr(
        "seq", *scope, f"{parent.code} AS old_code", f"new_{parent.code} AS new_code"
    )
    requested_codes = requests.selectExpr(
        *scope, f"explode(array(old_code, new_code)) AS {parent.code}"
    )
    existing_codes = bloom_prefilter(
        rows.select(*scope, parent.code), requested_codes
    ).distinct()
    for column, how in (("old_code", "left_semi"), ("new_code", "left_anti")):
        requests = lookup(
            requests,
            existing_codes.withColumnRenamed(parent.code, column),
            [*scope, column],
            how,
        )
    valid_requests = requests.where("new_code IS NOT NULL")
    return first_per_key(
        first_per_key(valid_requests, [*scope, "old_code"]), [*scope, "new_code"]
    )


def cascade_rekey(
    tables: Mapping[str, DataFrame], mappings: Mapping[str, DataFrame]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply each parent's code changes to its own rows and cascade them to every referencing foreign key.

    ``mappings`` holds the output of ``build_rekey_mapping`` for each parent. Returns the affected tables and a
    change log with one row per changed value. Amounts are unchanged, so nothing is charged or paid again.
    """
    rekey_columns: dict[Table, dict[str, Table]] = {}
    for parent in (TABLES[name] for name in mappings):
        rekey_columns.setdefault(parent, {})[parent.code] = parent
        for child, foreign_keys in get_foreign_keys_to(parent).items():
            rekey_columns.setdefault(child, {}).update(
                {fk.column: parent for fk in foreign_keys}
            )

    rekeyed, logs = {}, []
    for table, parents in rekey_columns.items():
        rows, column_mappings = tables[table.name], {}
        for column, parent in parents.items():
            code_exprs = f"old_code AS {column}", f"new_code AS new_{column}"
            column_mappings[column] = mappings[parent.name].selectExpr(
                *_get_scope_columns(parent), *code_exprs
            )
        candidates, passthrough = bloom_split(
            rows,
            *(
                mapping.drop(f"new_{column}")
                for column, mapping in column_mappings.items()
            ),
        )
        for column, parent in parents.items():
            candidates = lookup(
                candidates,
                column_mappings[column],
                [*_get_scope_columns(parent), column],
            )
        new_codes = {column: F.coalesce(f"new_{column}", column) for column in parents}
        rekeyed[table.name] = (
            candidates.withColumns(new_codes)
            .select(*rows.columns)
            .unionByName(passthrough)
        )
        stack_args = ", ".join(
            f"'{column}', string({column}), string(new_{column})" for column in parents
        )
        unpivot_expr = F.expr(
            f"stack({len(parents)}, {stack_args}) AS (column_name, old_value, new_value)"
        )
        changed = candidates.where(
            " OR ".join(f"new_{column} IS NOT NULL" for column in parents)
        )
        logs.append(
            changed.select(
                F.lit(table.name).alias("table_name"), row_ref(table), unpivot_expr
            )
        )
    return rekeyed, union_all(logs).where("new_value IS NOT NULL")


def delete_unreferenced(
    tables: Mapping[str, DataFrame], parent: Table, requests: DataFrame
) -> DataFrame:
    """Validate ``requests`` to delete ``parent`` rows by key, adding an ``outcome``: no_target, blocked or deleted.

    ``children`` counts the rows that reference the target. All requests are checked against the same
    snapshot, so one delete never unblocks another.
    """
    key = list(parent.key)
    flag_sources = {"is_present": tables[parent.name], "is_requested": requests}
    flagged_keys = [
        rows.selectExpr(*key, f"true AS {flag}") for flag, rows in flag_sources.items()
    ]
    for child, foreign_keys in get_foreign_keys_to(parent).items():
        for index, fk in enumerate(foreign_keys):
            # A row that references the same parent in two columns is counted once.
            prior_columns = [
                other.column for other in foreign_keys[:index] if other.role == fk.role
            ]
            is_first_reference = " AND ".join(
                [fk.is_set, *(f"NOT {fk.column} <=> {name}" for name in prior_columns)]
            )
            key_exprs = (
                f"{source} AS {name}" for name, source in fk.parent_key.items()
            )
            flagged_keys.append(
                tables[child.name]
                .where(is_first_reference)
                .selectExpr(*key_exprs, "true AS is_child")
            )
    targets = (
        bloom_prefilter(union_all(flagged_keys), requests.select(*key))
        .groupBy(*key)
        .agg(
            F.count_if("is_child").alias("children"),
            *(F.max(name).alias(name) for name in flag_sources),
        )
        .where("is_present AND is_requested")
    )
    outcome = "CASE WHEN is_present IS NULL THEN 'no_target' WHEN children > 0 THEN 'blocked' ELSE 'deleted' END"
    joined = lookup(requests, targets, key)
    return joined.selectExpr(
        *requests.columns, f"{outcome} AS outcome", "coalesce(children, 0) AS children"
    )


def apply_deletes(rows: DataFrame, parent: Table, outcomes: DataFrame) -> DataFrame:
    """Remove the rows that ``delete_unreferenced`` marked as deleted."""
    deleted_keys = outcomes.where("outcome = 'deleted'").select(*parent.key).distinct()
    candidates, passthrough = bloom_split(rows, deleted_keys)
    return lookup(candidates, deleted_keys, parent.key, "left_anti").unionByName(
        passthrough
    )


def _get_scope_columns(parent: Table) -> list[str]:
    return [name for name in parent.key if name == "property_id"]
