"""Resolve order-dependent client code changes, including chains and swaps."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.components import connected_components
from innledger.distributed.groups import has_oversized_group, lookup
from innledger.distributed.running import OrderedGroups, previous_non_null
from innledger.distributed.waves import apply_in_order
from innledger.operators.changes import get_table_changes
from innledger.schema import CLIENT
from innledger.sources.scratch import materialize


def resolve_client_rekeys(
    client: DataFrame, amendment: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replay client code changes in arrival order.

    Returns ``client_id``, ``final_id`` and ``renames`` for renamed clients, and the ``seq`` of each applied change.
    A change applies only if its source code is in use and its target code is unused at that point.
    Changes depend on each other only through shared codes, so each connected component is
    replayed independently.
    """
    changes = get_table_changes(amendment, CLIENT, "rekey", ["client_id"])
    changes = (
        changes.selectExpr("seq", "client_id AS a", "new_client_id AS b")
        .where("a != b")
        .distinct()
    )
    if has_oversized_group(_get_referenced_codes(changes), ["code"]):
        changes = materialize(_drop_infeasible_changes(changes, client))
    components = materialize(
        connected_components(changes).selectExpr("node AS code", "component")
    )
    client_state = client.selectExpr(
        "client_id", "client_id AS code", "0L AS renames"
    ).join(components, "code")
    component_changes = lookup(
        changes, components.withColumnRenamed("code", "a"), ["a"], "inner"
    )
    client_state, applied = apply_in_order(
        client_state,
        component_changes,
        ["component"],
        _get_referenced_codes,
        _apply_renames_in_order,
    )
    return client_state.where("renames > 0").selectExpr(
        "client_id", "code AS final_id", "renames"
    ), applied.select("seq")


def _drop_infeasible_changes(changes: DataFrame, client: DataFrame) -> DataFrame:
    """Drop changes whose source code is known to be unused or whose target code is known to be in use.

    A code's state is known at its first reference. If that state permits the change, the other code is
    guaranteed to be unused (source) or in use (target) afterwards, until a change in the opposite direction.
    This check needs no replay, so changes on a hot key can be pruned in parallel.
    """
    code_refs = changes.selectExpr(
        "seq", "stack(2, a, true, b, false) AS (code, leaves)"
    )
    first_refs = code_refs.groupBy("code").agg(
        F.min("seq").alias("seq"), F.min_by("leaves", "seq").alias("leaves")
    )
    existing_codes = client.selectExpr("client_id AS code", "true AS held")
    feasible_first_refs = first_refs.join(existing_codes, "code", "left").where(
        "leaves = (held IS NOT NULL)"
    )
    counterpart_refs = feasible_first_refs.selectExpr(
        "seq", "NOT leaves AS leaves", "true AS settles"
    )
    history = OrderedGroups.of(
        code_refs.join(counterpart_refs, ["seq", "leaves"], "left"), ["code"], ["seq"]
    )
    known_states = history.with_columns(
        is_free=previous_non_null("IF(leaves, settles, false)"),
        is_held=previous_non_null("IF(leaves, false, settles)"),
    )
    return changes.join(
        known_states.rows.where("IF(leaves, is_free, is_held)").select("seq"),
        "seq",
        "left_anti",
    )


def _get_referenced_codes(changes: DataFrame) -> DataFrame:
    return changes.selectExpr("explode(array(a, b)) AS code")


def _apply_renames_in_order(rows: Iterator) -> Iterator:
    clients_by_code = {}
    for row in rows:
        if row.seq is None:
            clients_by_code[row.code] = row
        elif row.a in clients_by_code and row.b not in clients_by_code:
            client_row = clients_by_code.pop(row.a)
            clients_by_code[row.b] = client_row._replace(
                code=row.b, renames=client_row.renames + 1
            )
            yield row
    yield from clients_by_code.values()
