"""Apply changes sequentially, where each change depends on the state produced by earlier ones."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.distributed.groups import (
    find_oversized_groups,
    has_oversized_group,
    lookup,
    get_max_task_rows,
    union_all,
)
from innledger.distributed.running import number_rows
from innledger.distributed.scan import GroupProcessor, scan_groups
from innledger.sources.scratch import materialize, replace_materialized

DependencyResolver = Callable[[DataFrame], DataFrame]
StateLoader = Callable[[DataFrame, DataFrame], DataFrame]

# One row for the change itself, plus at most two state rows.
_ROWS_PER_CHANGE = 3


def get_max_wave_size(spark: SparkSession) -> int:
    """Return the maximum number of changes per scope that fit in a single task along with their state rows."""
    return max(get_max_task_rows(spark) // _ROWS_PER_CHANGE, 1)


def apply_in_order(
    state_df: DataFrame,
    changes_df: DataFrame,
    scope: Sequence[str],
    reach: DependencyResolver,
    processor: GroupProcessor,
    state_loader: StateLoader | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``changes_df`` to ``state_df`` in ``seq`` order, and return the new state and the processed changes.

    Scopes are independent and run in parallel. ``reach`` maps changes to the keys of the state rows they
    can modify, at most two per change. ``processor`` receives one scope's affected state rows (null ``seq``)
    followed by its changes, and yields the final version of both. ``state_loader`` receives the same rows and
    the unaffected state, which cannot change meanwhile, and adds any context the processor needs from it.

    A scope with too many changes for one task is processed in consecutive batches (waves), each
    materialized before the next begins.
    """

    def apply_wave(
        state_df: DataFrame, changes_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        key_df = reach(changes_df).distinct()
        affected_df, unaffected_df = (
            lookup(state_df, key_df, key_df.columns, how)
            for how in ("left_semi", "left_anti")
        )
        input_df = union_all([affected_df, changes_df])
        result_df = materialize(
            scan_groups(
                state_loader(input_df, unaffected_df) if state_loader else input_df,
                scope,
                ["seq"],
                processor,
            )
        )
        new_state_df = unaffected_df.unionByName(
            result_df.where("seq IS NULL").select(*state_df.columns)
        )
        return new_state_df, result_df.where("seq IS NOT NULL").select(
            *changes_df.columns
        )

    wave_size = get_max_wave_size(changes_df.sparkSession)
    if not has_oversized_group(changes_df, scope, wave_size):
        return apply_wave(state_df, changes_df)

    numbered_df = number_rows(changes_df, scope, ["seq"], "position")
    numbered_df = materialize(
        numbered_df.selectExpr(
            *changes_df.columns, f"(position - 1) DIV {wave_size} AS wave"
        ),
        ["wave"],
    )
    oversized_keys_df = materialize(find_oversized_groups(changes_df, scope, wave_size))

    state_df, first_processed_df = apply_wave(
        state_df, numbered_df.where("wave = 0").drop("wave")
    )
    completed_df, state_df = (
        lookup(state_df, oversized_keys_df, scope, how)
        for how in ("left_anti", "left_semi")
    )
    checkpoint_df = state_df
    processed_dfs = [first_processed_df]
    for wave in range(1, numbered_df.agg(F.max("wave")).first()[0] + 1):
        checkpoint_df = replace_materialized(checkpoint_df, state_df)
        state_df, processed_df = apply_wave(
            checkpoint_df, numbered_df.where(f"wave = {wave}").drop("wave")
        )
        processed_dfs.append(processed_df)
    return completed_df.unionByName(state_df), union_all(processed_dfs)
