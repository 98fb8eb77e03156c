"""Running totals and lag/lead values over ordered groups of any size.

A standard window sends a whole group to one task. Here rows are range-partitioned evenly, so a large group
spans many partitions. Windows run within each partition, and partial aggregates carry values across boundaries.
A group that crosses a boundary is always first in the next partition, so only those groups are aggregated.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class _WindowTemplates:
    """SQL templates for a window function's phases: local window, partial aggregate, cross-partition window, merge."""

    inside: str
    summary: str
    across: str
    combine: str = "coalesce({inside}, {across})"


_SUM = _WindowTemplates(
    inside="sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
    summary="sum({value})",
    across="sum({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    combine="coalesce({inside}, 0) + coalesce({across}, 0)",
)
_PREVIOUS = _WindowTemplates(
    inside="last({value}, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    summary="max_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)",
    across="last({value}, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
)
_FOLLOWING = _WindowTemplates(
    inside="lead({value}) IGNORE NULLS OVER ({window})",
    summary="min_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)",
    across="lead({value}) IGNORE NULLS OVER ({window})",
)

WindowMeasure = tuple[_WindowTemplates, str]


def running_sum(value: str) -> WindowMeasure:
    """Return a measure for the cumulative sum of ``value``, including the current row."""
    return _SUM, value


def previous_non_null(value: str) -> WindowMeasure:
    """Return a measure for the last non-null ``value`` before each row."""
    return _PREVIOUS, value


def following(value: str) -> WindowMeasure:
    """Return a measure for the first non-null ``value`` after each row."""
    return _FOLLOWING, value


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which must be unique within a group."""

    sliced: DataFrame
    first_groups: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        # Range boundaries are sampled, so materialize to give every consumer the same partitioning.
        partitioned_df = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                _SLICE, F.spark_partition_id()
            )
        )
        first_groups_df = (
            partitioned_df.groupBy(_SLICE)
            .agg(F.min(F.struct(*keys)).alias("first"))
            .select("first.*")
        )
        return cls(partitioned_df, first_groups_df, keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: str) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add one column per measure."""
        window = f"PARTITION BY {', '.join(self.keys)}, {_SLICE} ORDER BY {', '.join(self.order)}"
        measure_exprs = [
            templates.combine.format(
                inside=templates.inside.format(value=value, window=window),
                across=f"_{name}",
            )
            + f" AS {name}"
            for name, (templates, value) in measures.items()
        ]
        joined_df = self.sliced.join(
            F.broadcast(self._carried(measures)), [*self.keys, _SLICE], "left"
        )
        return replace(
            self, sliced=joined_df.selectExpr(*self.sliced.columns, *measure_exprs)
        )

    def _carried(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        """Compute the values carried into each partition from the others. Only its first and last groups
        can cross a boundary, so there are at most two rows per shuffle partition, regardless of data size.
        """
        order_by = ", ".join(self.order)
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY {_SLICE}"
        partial_aggs, carry_exprs = [], []
        for name, (templates, value) in measures.items():
            partial_aggs.append(
                F.expr(
                    f"{templates.summary.format(value=value, order=order_by)} AS {name}"
                )
            )
            carry_exprs.append(
                f"{templates.across.format(value=name, window=window)} AS _{name}"
            )
        return (
            self.sliced.join(
                F.broadcast(self.first_groups), list(self.keys), "left_semi"
            )
            .groupBy(*self.keys, _SLICE)
            .agg(*partial_aggs)
            .selectExpr(*self.keys, _SLICE, *carry_exprs)
            .where(" OR ".join(f"_{name} IS NOT NULL" for name in measures))
        )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group as ``output_col``."""
    return (
        OrderedGroups.of(df, keys, order_by)
        .with_columns(**{output_col: running_sum("1")})
        .rows
    )
