"""Embedding deduplication using random-hyperplane LSH, cosine similarity and connected components.

Each hash table assigns a vector to a bucket by the signs of its random projections. Candidate pairs
in a bucket are verified by exact cosine similarity and counted only in the first table where they
collide. Tasks return each vector's degree and a spanning forest rather than the full list of pairs.

Skewed buckets are split into blocks, so each block pair is a task of bounded size. Skew usually
comes from one large group of duplicates. By the triangle inequality, vectors within half the
threshold angle of a common pivot form a *clique*, whose edges are counted without comparing pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import to_list_array, list_lengths, iter_sorted_groups
from tillstar.llm.frames import checkpoint_with_shuffle_cleanup
from tillstar.llm.linking import local_connected_components
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join, clear_partitioning
from tillstar.operators.ranking import get_first_per_key
from tillstar.operators.rows import union_all

VECTORS_PER_BLOCK = 512

# Each hash table shuffles the vectors once, so this bounds shuffle disk usage.
_TABLES_PER_PASS = 8
# Larger buckets need fewer tables, and one matrix product compares all vectors in a bucket.
_VECTORS_PER_BUCKET = 128
_MIN_BITS = 6
# Prevents rounding errors from adding a vector to a clique.
_CLIQUE_MARGIN = 1e-9

_BUCKET_COLUMNS = ["space", "table", "key"]


@dataclass(frozen=True)
class Hyperplanes:
    """Random hyperplanes for LSH: `tables` hash tables with `bits` hyperplanes each."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def suited_to(
        cls, num_vectors: int, threshold: float, miss_rate: float
    ) -> "Hyperplanes":
        """Choose enough bits for small buckets and enough tables for `miss_rate` at `threshold`."""
        bits = max(_MIN_BITS, (num_vectors // _VECTORS_PER_BUCKET).bit_length())
        table_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            math.ceil(math.log(miss_rate, table_miss_rate)) if table_miss_rate else 1,
            bits,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector, with each table's sign bits packed into an integer key."""
        shape = (vectors.shape[1], self.tables * self.bits)
        signs = vectors @ np.random.default_rng(self.seed).standard_normal(shape) > 0
        return signs.reshape(len(vectors), self.tables, self.bits) @ 2 ** np.arange(
            self.bits
        )


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Match rows with the same `label` and an `embedding` cosine similarity >= `threshold`.

    Returns `vec_id`, `n_links`, `component_id` (the smallest ID in the connected component) and
    `kept`. Pairs below the threshold never match. A pair exactly at the threshold is missed with
    probability `miss_rate` regardless of input size, and more similar pairs far less often.

    Null, empty and zero vectors, vectors with a null or non-finite element, and rows with a null
    label or ID match nothing. Vectors of different dimensions never match each other. Rows that
    share an ID are deduplicated to their smallest vector and all receive its result. Other columns
    are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1.")
    df = df.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    valid_df = df.filter(
        """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('Infinity'))"""
    )
    max_label_count = (
        valid_df.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    planes = Hyperplanes.suited_to(max_label_count, threshold, miss_rate)
    deduped_df = get_first_per_key(valid_df, ["vec_id"], ["label", "embedding"])
    vectors = checkpoint_with_shuffle_cleanup(_compute_lsh_keys(deduped_df, planes))

    cliques = checkpoint_with_shuffle_cleanup(
        _assign_cliques(vectors, threshold, vectors_per_block)
    )
    vectors = lookup_join(vectors, cliques, "vec_id", "left")
    vectors = vectors.withColumn("clique", F.coalesce("clique", "vec_id"))
    skew_plan = checkpoint_with_shuffle_cleanup(
        _plan_skewed_buckets(vectors, vectors_per_block)
    )
    edge_dfs = [_build_clique_edges(cliques)]
    for first_table in range(0, planes.tables, _TABLES_PER_PASS):
        in_pass = F.col("table").between(
            first_table, first_table + _TABLES_PER_PASS - 1
        )
        members = _members(vectors).filter(in_pass)
        edge_dfs.append(
            checkpoint_with_shuffle_cleanup(
                _find_verified_edges(members, skew_plan, planes, threshold)
            )
        )
    return _summarize_components(df.select("vec_id"), union_all(edge_dfs))


def _compute_lsh_keys(df: DataFrame, planes: Hyperplanes) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = list_lengths(vectors)
        keys = np.zeros((len(vectors), planes.tables), np.int64)
        for length in np.unique(lengths):
            keys[lengths == length] = planes.keys(
                _to_scaled_matrix(vectors.filter(lengths == length))
            )
        return to_list_array(keys.ravel(), np.arange(len(vectors) + 1) * planes.tables)

    space = F.xxhash64("label", F.size("embedding")).alias("space")
    return df.select(
        "vec_id", "embedding", space, hash_vectors("embedding").alias("keys")
    )


def _members(vectors: DataFrame) -> DataFrame:
    """Explode to one row per vector and hash table.

    A bucket is identified by `space` (a hash of the label and dimension), `table` and `key`.
    """
    return vectors.select("*", F.posexplode("keys").alias("table", "key")).drop("keys")


def _assign_cliques(
    vectors: DataFrame, threshold: float, vectors_per_block: int
) -> DataFrame:
    """Return `vec_id` and `clique`, the smallest pivot ID within half the threshold angle.

    A skewed bucket's pivot is its vector with the smallest ID. Each vector is compared only with
    the pivots of its own buckets.
    """
    members = _members(vectors)
    buckets = members.groupBy(_BUCKET_COLUMNS).agg(
        F.min("vec_id").alias("clique"), F.count("*").alias("n")
    )
    pivots = lookup_join(
        buckets.filter(F.col("n") > vectors_per_block),
        vectors.selectExpr("vec_id AS clique", "embedding AS pivot"),
        "clique",
    )
    pivots = checkpoint_with_shuffle_cleanup(pivots)
    candidates = lookup_join(
        members.drop("embedding"), pivots.drop("pivot"), _BUCKET_COLUMNS
    )
    candidates = clear_partitioning(candidates).select("vec_id", "clique").distinct()
    pairs = lookup_join(candidates, vectors.select("vec_id", "embedding"), "vec_id")
    pairs = lookup_join(
        pairs, pivots.select("clique", "pivot").dropDuplicates(["clique"]), "clique"
    )
    is_near_pivot = (
        _cosine_similarity("embedding", "pivot")
        >= math.cos(math.acos(threshold) / 2) + _CLIQUE_MARGIN
    )
    return (
        pairs.filter(is_near_pivot)
        .groupBy("vec_id")
        .agg(F.min("clique").alias("clique"))
    )


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    """Return the cosine similarity, or null if a squared norm risks overflow or underflow."""

    def dot(left: str, right: str) -> Column:
        products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    def norm(vector: str) -> Column:
        return F.when(
            dot(vector, vector).between(1e-200, 1e200), F.sqrt(dot(vector, vector))
        )

    return dot(left_col, right_col) / (norm(left_col) * norm(right_col))


def _build_clique_edges(cliques: DataFrame) -> DataFrame:
    degrees = cliques.groupBy("clique").agg((F.count("*") - 1).alias("n_links"))
    return lookup_join(cliques, degrees, "clique").selectExpr(
        "vec_id", "clique AS root", "n_links"
    )


def _plan_skewed_buckets(vectors: DataFrame, vectors_per_block: int) -> DataFrame:
    """Return each skewed bucket's largest clique and block counts for it and the other vectors."""
    clique_sizes = (
        _members(vectors)
        .groupBy(*_BUCKET_COLUMNS, "clique")
        .agg(F.count("*").alias("n"))
    )
    bucket_sizes = clique_sizes.groupBy(_BUCKET_COLUMNS).agg(
        F.sum("n").alias("total"), F.max(F.struct("n", "clique")).alias("largest")
    )
    return bucket_sizes.filter(F.col("total") > vectors_per_block).selectExpr(
        *_BUCKET_COLUMNS,
        "largest.clique AS main_clique",
        f"int(ceil(largest.n / {vectors_per_block})) AS main_blocks",
        f"int(ceil((total - largest.n) / {vectors_per_block})) AS other_blocks",
    )


def _find_verified_edges(
    members: DataFrame, skew_plan: DataFrame, planes: Hyperplanes, threshold: float
) -> DataFrame:
    """Verify candidates and return `vec_id`, local component `root` and `n_links` per block pair.

    Summing `n_links` over block pairs gives a vector's number of verified edges.
    """
    planned_df = lookup_join(members, skew_plan, _BUCKET_COLUMNS, "left").fillna(
        {"main_blocks": 0, "other_blocks": 1}
    )
    # The largest clique's blocks are numbered last and paired only with blocks outside that clique.
    tiles = planned_df.selectExpr(
        "*",
        """if(clique <=> main_clique, other_blocks + pmod(hash(vec_id), main_blocks),
            pmod(hash(vec_id), other_blocks)) AS block""",
        "other_blocks + if(clique <=> main_clique, 0, main_blocks) AS partners",
    ).filter("partners > 0")
    tiles = tiles.withColumn(
        "partner", F.expr("explode(sequence(0, partners - 1))")
    ).selectExpr(
        *_BUCKET_COLUMNS,
        "shiftleft(bigint(least(block, partner)), 32) + greatest(block, partner) AS tile",
        "block <= partner AS on_left",
        "block >= partner AS on_right",
        "vec_id",
        "clique",
        "embedding",
    )
    tile_keys = ["key", "space", "table", "tile"]
    verify = partial(
        _verify_block_pairs, tile_keys=tile_keys, planes=planes, threshold=threshold
    )
    return (
        tiles.repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(verify, "vec_id bigint, root bigint, n_links bigint")
    )


def _verify_block_pairs(
    batches: Iterator[pa.RecordBatch],
    tile_keys: list[str],
    planes: Hyperplanes,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    for tile in iter_sorted_groups(batches, tile_keys):
        if len(tile) < 2:
            continue
        vectors = _to_scaled_matrix(tile["embedding"])
        cliques = tile["clique"].to_numpy()
        on_left = np.asarray(tile["on_left"])
        on_right = np.asarray(tile["on_right"])
        left = np.flatnonzero(on_left)
        right = np.flatnonzero(on_right)
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        norm_products = np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        rows, columns = np.nonzero(
            vectors[left] @ vectors[right].T / norm_products >= threshold
        )
        src, dst = left[rows], right[columns]
        is_new = ((src < dst) | ~on_right[src]) & (cliques[src] != cliques[dst])
        if not is_new.any():
            continue
        src, dst = src[is_new], dst[is_new]
        for keys in planes.keys(vectors).T[: tile["table"][0].as_py()]:
            is_new = keys[src] != keys[dst]
            src, dst = src[is_new], dst[is_new]
        if len(src):
            ids = tile["vec_id"].to_numpy()
            n_links = np.bincount(np.append(src, dst))
            matched = np.flatnonzero(n_links)
            roots = ids[local_connected_components(len(tile), src, dst)]
            yield pa.record_batch(
                {
                    "vec_id": ids[matched],
                    "root": roots[matched],
                    "n_links": n_links[matched],
                }
            )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _summarize_components(ids: DataFrame, partial_edges: DataFrame) -> DataFrame:
    edges = checkpoint_with_shuffle_cleanup(
        partial_edges.groupBy("vec_id", "root").agg(F.sum("n_links").alias("n_links"))
    )
    components = connected_components(edges.select("vec_id", "root")).toDF(
        "vec_id", "label"
    )
    min_ids = components.groupBy("label").agg(F.min("vec_id").alias("smallest"))
    matched_df = lookup_join(components, min_ids, "label").join(
        edges.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "vec_id"
    )
    return lookup_join(ids, matched_df, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "coalesce(smallest, vec_id) <=> vec_id AS kept",
    )
