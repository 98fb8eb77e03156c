"""Sample a corpus to target source, language and topic shares, using iterative proportional fitting.

Token counts are aggregated into cells, one per combination of dimension values. Raking (Deming and
Stephan, 1940) scales the cell weights to each dimension's targets in turn until all are met. A cell's
weight, capped at 1, is the sampling probability of its documents. The cap is applied during raking,
so other cells compensate for a saturated one. Only DataFrame operations are used, with no Python UDFs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.distributed.groups import lookup
from innledger.llm.columns import (
    with_lookup_value,
    unused_column_name,
    with_struct_fields,
)
from innledger.llm.sampling import uniform
from innledger.sources.scratch import materialize, replace_materialized

Shares = Mapping[str, float]


def word_count(text: Column) -> Column:
    """Count words, as a proxy for the token count before a corpus is tokenised."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def lexical_topic(text: Column, n_topics: int = 8) -> Column:
    """Derive a topic for unlabelled text by mapping the MinHash of its long words to one of ``n_topics`` buckets.

    Two texts share a MinHash with probability equal to their long words' Jaccard similarity. Null if there are none.
    """
    long_words = F.regexp_extract_all(text, F.lit(r"\p{L}{6,}"), 0)
    return F.pmod(
        F.array_min(F.transform(long_words, lambda word: F.xxhash64(word))),
        F.lit(n_topics),
    )


def plan_mixture(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    token_count: Column,
    targets: Mapping[str, Shares] | None = None,
    keep_share: float = 0.5,
    exponent: float = 0.7,
    tolerance: float = 0.002,
    max_sweeps: int = 30,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each row's ``cell``, ``n_tokens``, sampling ``probability`` and ``sampled`` flag.

    The sample is expected to hold ``keep_share`` of the total ``token_count``. ``targets`` maps each dimension
    to the relative share of each value; omitted values get a share of 0, and values without tokens are ignored.
    A dimension without targets is smoothed, with shares proportional to token counts raised to ``exponent``.
    Raking stops when a sweep changes no value's tokens by more than the relative ``tolerance``. Infeasible
    targets are approximated as closely as ``max_sweeps`` allows, and the last dimension takes precedence.

    Null dimension values are treated as empty strings, and null or negative token counts as 0. The random draw
    depends only on ``seed`` and the id, so it is the same across reruns and for rows that share an id.
    """
    values = {
        name: F.coalesce(value.cast("string"), F.lit(""))
        for name, value in dimensions.items()
    }
    cell = F.struct(*(value.alias(name) for name, value in values.items()))
    token_count = F.greatest(token_count.cast("long"), F.lit(0))
    cells = materialize(
        docs.groupBy(cell.alias("cell")).agg(F.sum(token_count).alias("tokens"))
    )
    token_targets = [
        _compute_token_targets(
            cells, name, (targets or {}).get(name), keep_share, exponent
        )
        for name in dimensions
    ]
    cell_weights = _rake(cells, list(dimensions), token_targets, tolerance, max_sweeps)

    annotated = with_struct_fields(
        docs, F.struct(cell.alias("cell"), token_count.alias("n_tokens"))
    )
    annotated, prob_column = with_lookup_value(
        annotated, F.col("cell"), cell_weights.selectExpr("cell", "least(weight, 1)")
    )
    draw = uniform(F.lit(seed), id_column)
    plan = F.struct(
        F.col(prob_column).alias("probability"),
        (draw < F.col(prob_column)).alias("sampled"),
    )
    return with_struct_fields(annotated, plan).drop(prob_column)


def sample_mixture(
    docs: DataFrame, dimensions: Mapping[str, Column], token_count: Column, **options
) -> DataFrame:
    """Return the rows that ``plan_mixture`` samples with these options, keeping only the input columns."""
    row_column = unused_column_name(docs)
    plan = plan_mixture(
        docs.withColumn(row_column, F.struct("*")), dimensions, token_count, **options
    )
    return plan.where("sampled").select(f"{row_column}.*")


def _compute_token_targets(
    cells: DataFrame,
    dimension: str,
    shares: Shares | None,
    keep_share: float,
    exponent: float,
) -> DataFrame:
    """Return the sample's target token count for each ``value`` of one dimension."""
    marginals = cells.groupBy(F.col("cell")[dimension].alias("value")).agg(
        F.sum("tokens").alias("tokens")
    )
    if shares is None:
        target_weight = F.pow("tokens", exponent)
    else:
        share_map = F.map_from_arrays(
            F.lit([str(value) for value in shares]),
            F.lit([*map(float, shares.values())]),
        )
        target_weight = F.coalesce(
            F.try_element_at(share_map, F.col("value")), F.lit(0.0)
        )
    marginals = marginals.withColumn("wanted", target_weight * F.sign("tokens"))
    scale = marginals.agg(
        F.try_divide(F.sum("tokens") * keep_share, F.sum("wanted"))
    ).scalar()
    return marginals.select(
        "value", F.coalesce(F.col("wanted") * scale, F.lit(0.0)).alias("goal")
    )


def _rake(
    cells: DataFrame,
    dimensions: Sequence[str],
    token_targets: Sequence[DataFrame],
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    state = cells.withColumn("weight", F.lit(1.0))
    for i, (dimension, target) in enumerate(zip(dimensions, token_targets)):
        state = state.withColumn(f"value{i}", F.col("cell")[dimension])
        state = lookup(
            state, target.toDF(f"value{i}", f"goal{i}"), [f"value{i}"], "inner"
        )
    cells = replace_materialized(cells, state.hint("rebalance"))

    for _ in range(max_sweeps):
        state = cells.withColumn("miss", F.lit(0.0))
        for i in range(len(dimensions)):
            state = _fit_margin(state, f"value{i}", f"goal{i}")
        cells = replace_materialized(cells, state)
        if cells.where(F.col("miss") > tolerance).isEmpty():
            break
    return cells


def _fit_margin(cells: DataFrame, value_column: str, target_column: str) -> DataFrame:
    """Scale each value's cells to its target; ``miss`` tracks the largest relative error a cell can still reduce."""
    expected = cells.groupBy(value_column).agg(
        F.expr("sum(tokens * least(weight, 1)) AS expected")
    )
    factor = f"nvl(try_divide({target_column}, expected), 0)"
    relative_error = (
        f"IF(weight > 0 AND least(weight, weight * {factor}) < 1, abs({factor} - 1), 0)"
    )
    updates = {
        "weight": F.expr(f"weight * {factor}"),
        "miss": F.expr(f"greatest(miss, {relative_error})"),
    }
    return (
        lookup(cells, expected, [value_column], "inner")
        .withColumns(updates)
        .drop("expected")
    )
