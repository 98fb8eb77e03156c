"""Near-duplicate detection for embeddings: link pairs by cosine similarity and find connected components.

1. Identical vectors are deduplicated into one node, stored with its binary code; see ``binary_codes``.
2. Random-hyperplane locality-sensitive hashing (LSH) assigns nodes to buckets. Labels with more nodes use
   more bits per band to keep buckets small, and more bands to keep the false negative rate constant.
3. Each bucket is split into blocks, and each pair of blocks is a tile processed by one task. Only the
   codes are shuffled to tiles, where the confidence bound prunes nearly all pairs.
4. The remaining candidate pairs are joined to their vectors and verified in double precision.

There are no false positives, and a pair exactly at the threshold is missed with probability at most
``miss_rate``. Tiles emit counts and spanning trees instead of all matching pairs. A dense cluster becomes
a *clique*: nodes within half the threshold angle of a pivot are guaranteed to match, so they are counted
without pairwise comparison. Only looser clusters need every pair compared, distributed across their tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.components import connected_components
from innledger.distributed.groups import lookup
from innledger.llm.arrays import to_list_array, packed, unpack_values
from innledger.llm.binary_codes import Codes, Quantiser, may_reach
from innledger.sources.scratch import materialize, release

_BUCKET_NODES = 256
_EXACT_VALUES = 1 << 18
_ROUNDING = 1e-9

_BUCKET = ("group", "band", "bucket")
_SIDES = ("left_block", "right_block")
_TILE = (*_BUCKET, *_SIDES)
_CODES_TYPE = "signs binary, factor float, levels binary, low float, step float"
_IS_USABLE = """label IS NOT NULL AND id IS NOT NULL AND exists(vector, x -> x != 0)
                AND forall(vector, x -> nvl(abs(x) < double('inf'), false))"""


def near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    block_nodes: int = 512,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Find near-duplicates and return one row per vector with its id, ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the vector's connected component.

    Vectors are compared only if they have the same dimension and, when ``label_column`` is set, the same label.
    A row has no matches if its id, label or vector is null, or its vector is all zeros or contains a null or
    non-finite value. Rows with duplicate ids count as separate vectors. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    search = _SimilaritySearch(threshold, miss_rate, seed)
    label = F.col(label_column) if label_column else F.lit(0)
    df = df.select(
        F.col(id_column).alias("id"),
        label.alias("label"),
        F.col(vector_column).alias("vector"),
    )
    # Identify each node by two hashes to make the collision probability negligible.
    df = df.selectExpr(
        "id",
        "vector",
        "xxhash64(label, size(vector)) AS group",
        f"IF({_IS_USABLE}, xxhash64(label, vector), NULL) AS hash",
        "xxhash64(vector, label) AS second_hash",
    )
    distinct = df.where("hash IS NOT NULL").groupBy(
        "group", "hash", "second_hash", "vector"
    )
    distinct = distinct.agg(F.count("*").alias("copies"), F.min("id").alias("lowest"))
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    counted = lookup(nodes, nodes.groupBy("group").count(), ["group"], "inner")
    schema = f"node long, group long, hash long, buckets array<int>, {_CODES_TYPE}"
    coded = materialize(
        counted.select("node", "group", "hash", "count", "vector").mapInArrow(
            search.encode, schema
        )
    )
    cliques = materialize(_find_cliques(coded, nodes, threshold, block_nodes))
    tiles = _tiles(lookup(coded, cliques.drop("copies"), ["node"]), block_nodes)
    candidates = tiles.groupBy(*_TILE).applyInArrow(
        lambda tile: search.screen(tile), tiles.schema
    )
    node_details = nodes.select("node", "copies", "vector").join(
        coded.select("node", "buckets"), "node"
    )
    tiles = lookup(candidates, node_details, ["node"], "inner").groupBy(*_TILE)
    edges = materialize(
        tiles.applyInArrow(lambda tile: search.link(tile), "a long, b long, links long")
    )
    release(coded)

    members = lookup(
        cliques,
        cliques.groupBy("clique").agg(F.sum("copies").alias("total")),
        ["clique"],
        "inner",
    )
    edges = edges.union(members.selectExpr("node", "clique", "total - copies"))
    nodes = lookup(
        nodes,
        edges.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")),
        ["node"],
    )
    nodes = lookup(nodes, connected_components(edges), ["node"]).withColumn(
        "component", F.expr("nvl(component, node)")
    )
    component_ids = nodes.groupBy("component").agg(F.min("lowest").alias("name"))
    nodes = lookup(nodes, component_ids, ["component"], "inner").select(
        "hash", "second_hash", "links", "copies", "name"
    )
    return lookup(df.drop("vector"), nodes, ["hash", "second_hash"]).select(
        F.col("id").alias(id_column),
        F.expr("nvl(links, 0) + nvl(copies - 1, 0) AS n_links"),
        F.expr("nvl(name, id) AS component_id"),
        F.expr("nvl(name = id, true) AS kept"),
    )


def _explode_bands(coded: DataFrame) -> DataFrame:
    return coded.select("*", F.posexplode("buckets").alias("band", "bucket")).drop(
        "buckets"
    )


def _find_cliques(
    coded: DataFrame, nodes: DataFrame, threshold: float, block_nodes: int
) -> DataFrame:
    """Return the nodes within half the threshold angle of the pivot of their largest oversized bucket.

    The pivot's node id is used as the ``clique`` id.
    """
    entries = _explode_bands(coded)
    pivots = entries.groupBy(*_BUCKET).agg(
        F.count("*").alias("size"), F.min_by("node", "hash").alias("pivot")
    )
    oversized = lookup(
        entries,
        materialize(pivots.where(F.col("size") > block_nodes)),
        _BUCKET,
        "inner",
    )
    assignments = oversized.groupBy("node").agg(
        F.max(F.struct("size", "pivot"))["pivot"].alias("clique")
    )
    pivot_pairs = lookup(
        assignments.join(nodes, "node"),
        nodes.selectExpr("node AS clique", "vector AS pivot"),
        ["clique"],
        "inner",
    )
    dot = "aggregate(zip_with({}, {}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)".format
    cosine = F.expr(
        f"try_divide({dot('vector', 'pivot')}, sqrt({dot('vector', 'vector')} * {dot('pivot', 'pivot')}))"
    )
    is_close = (
        F.nanvl(cosine, F.lit(0.0)) > math.cos(math.acos(threshold) / 2) + _ROUNDING
    )
    return pivot_pairs.where(is_close).select("node", "clique", "copies")


def _tiles(coded: DataFrame, block_nodes: int) -> DataFrame:
    """Replicate each node's code to every tile that includes its block.

    A bucket's largest clique gets dedicated blocks, numbered after the ``open`` blocks and paired only with those.
    """
    entries = _explode_bands(coded)
    largest = F.expr(
        "max(struct(count, clique)) FILTER (WHERE clique IS NOT NULL) AS largest"
    )
    sizes = (
        entries.groupBy(*_BUCKET, "clique")
        .count()
        .groupBy(*_BUCKET)
        .agg(F.sum("count").alias("size"), largest)
    )
    layouts = sizes.where(F.col("size") > block_nodes).selectExpr(
        *_BUCKET,
        "largest.clique AS largest",
        f"(size - nvl(largest.count, 0)) DIV {block_nodes} + 1 AS open",
        f"open + ceil(nvl(largest.count, 0) / {block_nodes}) AS blocks",
    )
    entries = lookup(entries, materialize(layouts), _BUCKET).fillna(
        1, ["open", "blocks"]
    )
    entries = entries.selectExpr(
        "*",
        "IF(clique = largest, open + pmod(hash, blocks - open), pmod(hash, open)) AS block",
        "explode(sequence(0, IF(clique = largest, open, blocks) - 1)) AS other",
    )
    block_exprs = (
        "least(block, other) AS left_block",
        "greatest(block, other) AS right_block",
    )
    return entries.selectExpr(
        *_BUCKET, *block_exprs, "block", "node", "hash", "clique", *Codes._fields
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side search steps. ``miss_rate`` is split evenly between LSH banding and the confidence bound."""

    threshold: float
    miss_rate: float
    seed: int

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_quantiser = cache(Quantiser)
        get_planes = cache(self._planes)
        for batch in batches:
            bits = np.ceil(
                np.log2(1 + batch["count"].to_numpy() / _BUCKET_NODES)
            ).astype(np.int64)
            shapes = np.column_stack([pc.list_value_length(batch["vector"]), bits])
            for dimension, band_bits in np.unique(shapes, axis=0).tolist():
                subset = batch.filter((shapes == (dimension, band_bits)).all(axis=1))
                unit_vectors = _to_unit_vectors(subset["vector"])
                sign_bits = (
                    unit_vectors @ get_planes(dimension, band_bits) > 0
                ).reshape(len(subset), -1, band_bits)
                buckets = (sign_bits @ (1 << np.arange(band_bits))).astype(np.int32)
                offsets = np.arange(len(subset) + 1)
                columns = {name: subset[name] for name in ("node", "group", "hash")}
                columns["buckets"] = to_list_array(
                    buckets.ravel(), offsets * buckets.shape[1]
                )
                for name, values in (
                    get_quantiser(dimension, self.seed)
                    .encode(unit_vectors)
                    ._asdict()
                    .items()
                ):
                    columns[name] = (
                        packed(values.ravel(), offsets * values.shape[1])
                        if values.ndim == 2
                        else values
                    )
                yield pa.record_batch(columns)

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows in at least one candidate pair, based on their quantised codes."""
        left, right, is_candidate = self._doubtful(tile)
        return tile.take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs using exact cosine similarity.

        Return each matched node ``a``, its spanning tree root ``b`` and its number of matching vectors, ``links``.
        """
        left, right, is_candidate = self._doubtful(tile)
        # Assign each pair to the first band in which it shares a bucket, to avoid double counting.
        buckets = _to_matrix(tile["buckets"].combine_chunks())
        for earlier_band in buckets.T[: tile["band"][0].as_py()]:
            is_candidate &= earlier_band[left, None] != earlier_band[right]
        pairs = np.nonzero(is_candidate)
        a, b = left[pairs[0]], right[pairs[1]]
        is_match = (
            _cosine_similarities(
                _to_unit_vectors(tile["vector"].combine_chunks()), a, b
            )
            >= self.threshold
        )
        a, b = np.append(a[is_match], b[is_match]), np.append(b[is_match], a[is_match])
        links = np.bincount(a, tile["copies"].to_numpy()[b], len(tile)).astype(np.int64)
        nodes = tile["node"].to_numpy()
        return pa.table(
            {
                "a": nodes,
                "b": nodes[_find_component_roots(len(tile), a, b)],
                "links": links,
            }
        ).filter(links > 0)

    def _planes(self, dimension: int, band_bits: int) -> np.ndarray:
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** band_bits
        bands = math.ceil(math.log(self.miss_rate / 2) / math.log1p(-collision_prob))
        return np.random.default_rng([self.seed, dimension, band_bits]).standard_normal(
            (dimension, bands * band_bits)
        )

    def _doubtful(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of the tile's two blocks and a mask of the pairs that need exact verification."""
        fields = {name: tile[name].to_numpy() for name in ("factor", "low", "step")}
        fields |= {
            name: unpack_values(tile[name], np.uint8).reshape(len(tile), -1)
            for name in ("signs", "levels")
        }
        left, right = (
            np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in _SIDES
        )
        codes = Codes(**fields)
        z_score = NormalDist().inv_cdf(1 - self.miss_rate / 2)
        is_candidate = may_reach(
            codes.take(left), codes.take(right), self.threshold, z_score
        )
        cliques = tile["clique"].fill_null(-1).to_numpy()
        is_candidate &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)
        if np.array_equal(left, right):
            rank = np.lexsort(
                (tile["node"].to_numpy(), tile["hash"].to_numpy())
            ).argsort()
            is_candidate &= rank[:, None] < rank
        return left, right, is_candidate


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _to_unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = _to_matrix(column).astype(np.float64)
    # Rescale first to avoid overflow or underflow when squaring very large or small components.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(
    unit_vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(a))
    chunk_size = max(_EXACT_VALUES // unit_vectors.shape[1], 1)
    for start in range(0, len(a), chunk_size):
        chunk = slice(start, start + chunk_size)
        cosines[chunk] = np.einsum(
            "ij,ij->i", unit_vectors[a[chunk]], unit_vectors[b[chunk]]
        )
    return cosines


def _find_component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum row index in the connected component of each of ``count`` rows.

    The edges ``(a, b)`` must be given in both directions.
    """
    roots = np.arange(count)
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, roots[a], roots[b])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
