"""Tests for top-k inner product search, checked against brute-force search."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from medtally.llm import queries
from medtally.llm.norm_buckets import TopKInnerProducts
from medtally.llm.statements import NEAREST_VECTORS
from medtally.llm.vector_search import top_k_inner_products

RNG = np.random.default_rng(0)

VECTOR_CASES = {
    "equal lengths": RNG.choice([-20, 20], (3000, 16)),
    "skewed lengths": (
        RNG.normal(size=(3000, 8)) * RNG.lognormal(3, 2, (3000, 1))
    ).astype(int),
    "clusters": 500 * np.eye(40, dtype=int)[RNG.integers(40, size=3000)]
    + RNG.integers(-9, 10, (3000, 40)),
    "ties and zeros": RNG.integers(-1, 2, (3000, 2)),
    "beyond doubles": RNG.integers(10**9, 10**9 + 3, (600, 4)),
}


def brute_force_top_k(
    query_ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple]:
    """Return the top-k neighbors by inner product for each row index in ``query_ids``, excluding self-matches."""
    return [
        (query_id, rank, neighbor_id, scores[neighbor_id])
        for query_id in query_ids
        for scores in [vectors @ vectors[query_id]]
        for rank, neighbor_id in enumerate(
            [i for i in np.argsort(-scores, kind="stable")[: k + 1] if i != query_id][
                :k
            ],
            1,
        )
    ]


def make_vectors_df(spark, ids, vectors, element_type=pa.int64(), **extra_columns):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(element_type)),
    }
    return spark.createDataFrame(pa.table({**columns, **extra_columns}))


@pytest.mark.parametrize("kind", VECTOR_CASES)
def test_pruning_computes_fewer_products_and_matches_brute_force(kind):
    vectors = VECTOR_CASES[kind]
    query_ids = np.arange(0, len(vectors), 7)
    top_k = TopKInnerProducts(vectors[query_ids], 3, query_ids)
    top_k.search(np.arange(len(vectors)), vectors)
    assert list(zip(top_k.ids.ravel(), top_k.scores.ravel())) == [
        row[2:] for row in brute_force_top_k(query_ids, vectors, 3)
    ]
    if kind in ("skewed lengths", "clusters"):
        assert top_k.products_computed < 0.3 * len(query_ids) * len(vectors)


@pytest.mark.parametrize("kind", ["skewed lengths", "ties and zeros"])
def test_sharding_and_query_batching_do_not_change_result(spark, kind):
    vectors = VECTOR_CASES[kind][:600]
    vectors_df = make_vectors_df(
        spark, range(600), vectors, shard=["the caller's"] * 600, length=[None] * 600
    )
    result = top_k_inner_products(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        4,
        skip_own_id=True,
        shard_vectors=50,
        block_queries=8,
    )
    assert sorted(result.collect()) == brute_force_top_k(
        np.arange(0, 600, 20), vectors, 4
    )


def test_handles_edge_case_vectors(spark):
    vectors = {
        1: [1.0, 2.0],
        2: [-3.0],
        3: [],
        4: None,
        5: [None, 1.0],
        6: [np.nan, 1.0],
        7: [np.inf],
        None: [9.0],
    }
    queries_df = make_vectors_df(
        spark, [1, 1, 4], [[1.0, 0.5, 7.0], [1.0, 0.5, 7.0], None], pa.float32()
    )
    result = top_k_inner_products(
        queries_df,
        make_vectors_df(
            spark, [*vectors, 1], [*vectors.values(), [1.0, 2.0]], pa.float32()
        ),
        9,
    )
    assert sorted(result.collect()) == [
        (1, 1, 1, 2.0),
        (1, 2, 1, 2.0),
        (1, 3, 3, 0.0),
        (1, 4, 2, -3.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [], [])
    single_row_df = make_vectors_df(spark, [1], [[1]])
    assert (
        top_k_inner_products(empty_df, single_row_df, 5).collect()
        == top_k_inner_products(single_row_df, empty_df, 5).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    sample = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    invalid_vectors = {
        "vec_id": [-50, -100, -150, -200],
        "embedding": [None, *([x] * 64 for x in (None, np.nan, -np.inf))],
    }
    embeddings = pa.concat_tables([sample, pa.table(invalid_vectors, sample.schema)])
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    expected = (
        duckdb.connect()
        .register("embeddings", embeddings)
        .execute(NEAREST_VECTORS)
        .fetchall()
    )
    result = queries.nearest_vectors(spark, str(tmp_path))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(result.collect()) == sorted(expected)
