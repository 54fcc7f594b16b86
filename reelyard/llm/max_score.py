"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose postings are the vectors that are nonzero in it. Vectors are partitioned into shards and
queries into blocks, both of bounded size. Each task indexes one shard and searches it for one block of queries,
and the top hits from all shards are merged per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.columns import bind
from reelyard.llm.arrays import concat_ranges
from reelyard.llm.corpus import cap_duplicate_rows

COMPONENTS_PER_BLOCK = 2_000_000
# If both squared norms are below this, the inner product and its partial sums fit in a bigint.
_MAX_SQUARED_LENGTH = 2.0**62
_SEEDS_PER_TERM = 8


def quantize(vector: Column | str, scale: float = 256) -> Column:
    """Quantize each component x to the bigint floor(scale * x).

    Return null if the vector is null, has a null or non-finite component, or has a norm that could overflow scores.
    """

    def floor_components(scaled: Column) -> Column:
        squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
        return F.when(
            squared_norm < _MAX_SQUARED_LENGTH,
            F.transform(scaled, lambda x: F.floor(x)),
        )

    return bind(
        F.transform(vector, lambda x: x.cast("double") * scale), floor_components
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id, rank, vec_id, score``.

    Both tables have a bigint ``vec_id`` and a ``vector`` from `quantize`; rows with a null in either are ignored.
    Ties go to the smaller id. A query never matches rows with its own id. Shorter vectors are zero-padded.
    Duplicate vector rows count as separate hits. Queries are deduplicated, and distinct queries that share an id are
    ranked separately.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.select("vec_id", "vector").dropna().distinct()
    vectors = cap_duplicate_rows(
        vectors.select("vec_id", "vector"), "vec_id", enough=k
    ).dropna()
    n_blocks, n_shards = (
        _block_count(df, components_per_block) for df in (queries, vectors)
    )

    def group_by_cell(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_buckets))
        )
        replicated = bucketed.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_replicas - 1))),
        )
        return (
            replicated.withColumn("cell", F.col("block") * n_shards + F.col("shard"))
            .drop(bucket_col, replica_col)
            .groupBy("cell")
        )

    hits = (
        group_by_cell(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(group_by_cell(vectors, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            partial(_search_cell, k),
            "query_id bigint, query bigint, vec_id bigint, score bigint",
        )
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _block_count(df: DataFrame, components_per_block: int) -> int:
    n_components = df.agg(F.count("*") * F.max(F.size("vector") + 1)).first()[0] or 1
    return math.ceil(n_components / components_per_block)


def _search_cell(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    hits = [np.empty((0, 4), np.int64)]
    if len(queries) and len(vectors):
        index = ShardIndex(
            vectors["vec_id"].to_numpy(), _to_padded_matrix(vectors["vector"])
        )
        # Sorting gives each query the same index on every shard, which distinguishes queries that share an id.
        query_matrix = np.column_stack(
            [queries["vec_id"].to_numpy(), _to_padded_matrix(queries["vector"])]
        )
        for query_index, query in enumerate(query_matrix[np.lexsort(query_matrix.T)]):
            ids, scores = index.search(query[1:], k, excluded_id=query[0])
            hits.append(
                np.column_stack(np.broadcast_arrays(query[0], query_index, ids, scores))
            )
    return pa.table(
        dict(zip(["query_id", "query", "vec_id", "score"], np.concatenate(hits).T))
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Build a zero-padded matrix with one row per vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix


class ShardIndex:
    """Inverted index of one shard: posting lists, min and max weights per term, and dense weights for random access."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self._ids = ids
        self._weights = np.ascontiguousarray(matrix.T)
        self._postings = [
            (np.flatnonzero(weights), weights[weights != 0])
            for weights in self._weights
        ]
        self._lowest, self._highest = self._weights.min(
            axis=1, initial=0
        ), self._weights.max(axis=1, initial=0)
        by_weight = np.argsort(self._weights, axis=1)
        self._lightest = by_weight[:, :_SEEDS_PER_TERM].copy()
        self._heaviest = by_weight[:, -_SEEDS_PER_TERM:].copy()
        self.weights_read = 0

    def search(
        self, query: np.ndarray, k: int, excluded_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows."""
        terms = np.flatnonzero(query[: len(self._weights)])
        upper_bounds = np.maximum(
            query[terms] * self._lowest[terms], query[terms] * self._highest[terms]
        )
        terms = terms[np.argsort(upper_bounds)]
        # Maximum contribution of the terms before each position. Python integers keep the sum from overflowing.
        prefix_bounds = np.cumsum([0, *np.sort(upper_bounds).tolist()], dtype=object)
        threshold = self._score_to_beat(query, terms, k, excluded_id)

        # A row that is in none of the essential lists cannot reach the threshold with the other terms alone.
        n_nonessential = int(np.count_nonzero(prefix_bounds[1:] < threshold))
        scores = np.zeros(len(self._ids), np.int64)
        for term in terms[n_nonessential:]:
            rows, weights = self._postings[term]
            np.add.at(scores, rows, weights * query[term])
            self.weights_read += len(rows)

        rows = np.flatnonzero(
            (scores >= threshold - prefix_bounds[n_nonessential])
            & (self._ids != excluded_id)
        )
        scores = scores[rows]
        for position in reversed(range(n_nonessential)):
            scores += self._weights[terms[position]][rows] * query[terms[position]]
            self.weights_read += len(rows)
            candidates = np.flatnonzero(scores >= threshold - prefix_bounds[position])
            rows = rows[candidates]
            scores = scores[candidates]
        top_k = np.lexsort([self._ids[rows], -scores])[:k]
        return self._ids[rows[top_k]], scores[top_k]

    def _score_to_beat(
        self, query: np.ndarray, terms: np.ndarray, k: int, excluded_id: int
    ) -> int:
        """Return a lower bound on the ``k``-th best score by scoring each term's highest-contributing rows."""
        seeds = np.unique(
            np.where(
                query[terms, None] > 0, self._heaviest[terms], self._lightest[terms]
            )
        )
        seeds = seeds[self._ids[seeds] != excluded_id]
        if len(seeds) < k:
            return int(np.iinfo(np.int64).min)
        self.weights_read += len(terms) * len(seeds)
        return int(np.sort(query[terms] @ self._weights[np.ix_(terms, seeds)])[-k])
