import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelyard.llm import queries, queries_sql
from reelyard.llm.max_score import ShardIndex, quantize, top_inner_products
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


def create_vectors_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    return df.select(
        "vec_id", quantize("embedding").alias("vector"), df.vec_id.alias("cell")
    )


def test_query_matches_reference_sql(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")

    expected = run_sql(queries_sql.NEAREST_VECTORS, "", embeddings=table)
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)


def test_sharded_search_with_ties_and_edge_cases_matches_reference_sql(
    spark, without_broadcasts
):
    rng = np.random.default_rng(0)
    rows = [(n, (rng.integers(-2, 3, 6) / 4).tolist()) for n in range(-100, 700)]
    rows += [
        (800, [0.0] * 6),
        (850, None),
        (900, [None] * 6),
        (950, [math.nan] * 6),
        (1000, [math.inf] + [0.0] * 5),
    ]
    rows += [(None, [1.0] * 6), *[(1050, [0.75] * 6)] * 12, (50, [-0.001] * 6)]
    vectors_df = create_vectors_df(spark, rows)

    neighbors_df = top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5, components_per_block=100
    )

    embeddings = pa.array([r[1] for r in rows], pa.list_(pa.float32()))
    table = pa.table({"vec_id": [r[0] for r in rows], "embedding": embeddings})
    assert_same_rows(
        neighbors_df, run_sql(queries_sql.NEAREST_VECTORS, "", embeddings=table)
    )


def test_short_vectors_are_scored_and_out_of_range_vectors_are_skipped(spark):
    vectors_df = create_vectors_df(
        spark, [(1, [1.0, 1.0, 1.0]), (2, [-1.0]), (3, []), (4, [1e30, 1.0])]
    )

    neighbors_df = top_inner_products(
        vectors_df.filter("vec_id = 1"), vectors_df.filter("vec_id > 1")
    )

    assert to_sorted_tuples(neighbors_df) == [(1, 1, 3, 0), (1, 2, 2, -65536)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        top_inner_products(
            create_vectors_df(spark, rows), create_vectors_df(spark, rows)
        ).count()
        == 0
    )


def test_most_postings_are_skipped_when_a_few_terms_dominate():
    rng = np.random.default_rng(1)
    matrix = rng.integers(-100, 100, (5_000, 40))
    query = (1_000 * 0.6 ** np.arange(40)).astype(np.int64) + 1
    index = ShardIndex(np.arange(5_000), matrix)

    _, scores = index.search(query, k=5, excluded_id=-1)

    assert scores.tolist() == sorted(matrix @ query, reverse=True)[:5]
    assert index.weights_read < matrix.size / 4
