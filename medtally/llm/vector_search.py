"""Exact maximum inner product search with norm-based pruning.

Vectors are range-partitioned by norm into shards, and queries are hashed into blocks. Each task processes one
shard and one block, so neither side is broadcast or has to fit in memory. The shard with the largest norms is
searched first and gives each query a score threshold. A query then searches only the shards whose norms are large
enough to reach it. Within a shard, ``norm_buckets`` prunes further.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from medtally.llm.frames import Workspace, checkpoint_result
from medtally.llm.norm_buckets import EPSILON, TopKInnerProducts

# The inner product of two integer vectors with norms below this limit fits in 64 bits.
_MAX_INTEGER_VECTOR_NORM = 3e9


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_vectors: int = 32_768,
    block_queries: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ranks start at 1, and ties go to the smaller id. Integer
    vectors get exact integer scores and raise an error if those could overflow; other types get doubles. Vectors
    with fewer dimensions are zero-padded. Rows with a null id or vector, or a null or non-finite component, are
    dropped. Queries are deduplicated; duplicate vectors are kept and treated as ties.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    numeric_type = "bigint" if is_integral else "double"
    spark = vectors.sparkSession
    shard_count = max(
        math.ceil(vectors.count() / shard_vectors),
        spark.sparkContext.defaultParallelism,
    )
    block_id = pmod(
        xxhash64("vec_id"), lit(max(math.ceil(queries.count() / block_queries), 1))
    )
    vectors_by_norm = _filter_valid_vectors(vectors, numeric_type).repartitionByRange(
        shard_count, desc("length"), "vec_id"
    )

    def search(probes: DataFrame) -> DataFrame:
        return _select_top_k(
            _search_shards(probes, shards, k, skip_own_id, numeric_type), k
        )

    with Workspace(spark) as workspace:
        shards = workspace.save(
            vectors_by_norm.withColumn("shard", spark_partition_id())
        )
        query_blocks = workspace.save(
            _filter_valid_vectors(queries, numeric_type)
            .distinct()
            .withColumns({"block": block_id, "shard": lit(0)})
        )
        first_shard_results = workspace.save(search(query_blocks))
        remaining_results = search(
            _select_candidate_shards(
                query_blocks,
                first_shard_results.filter(col("rank") == k),
                shards,
                shard_count,
            )
        )
        return checkpoint_result(
            _select_top_k(first_shard_results.unionByName(remaining_results), k)
        )


def _filter_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    """Drop invalid rows and add each vector's L2 norm as ``length``."""
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    df = df.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast(f"array<{numeric_type}>"),
        sqrt(squared_norm).alias("length"),
    )
    if numeric_type == "bigint":
        overflow_error = raise_error(
            "An integer vector is too long for 64-bit products. Cast it to double."
        )
        df = df.withColumn(
            "length",
            when(df.length > _MAX_INTEGER_VECTOR_NORM, overflow_error).otherwise(
                df.length
            ),
        )
    return df.filter(isnotnull("vec_id") & (col("length") < math.inf))


def _select_candidate_shards(
    query_blocks: DataFrame, kth_results: DataFrame, shards: DataFrame, shard_count: int
) -> DataFrame:
    """Pair each query with every remaining ``shard`` whose maximum norm could reach the query's k-th best score."""
    thresholds = kth_results.select(col("query_id").alias("vec_id"), "score")
    remaining_shards = explode(array_remove(sequence(lit(0), lit(shard_count - 1)), 0))
    probes = query_blocks.join(thresholds, "vec_id", "left").withColumn(
        "shard", remaining_shards
    )
    probes = probes.join(
        shards.groupBy("shard").agg(F.max("length").alias("longest")), "shard"
    )
    return probes.filter(
        isnull("score")
        | (col("length") * col("longest") * (1 + EPSILON) >= col("score"))
    )


def _search_shards(
    probes: DataFrame, shards: DataFrame, k: int, skip_own_id: bool, numeric_type: str
) -> DataFrame:
    """Return the top ``k`` matches per query and probed shard. Shards are replicated only to blocks that probe them."""

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        width = max(
            pc.max(pc.list_value_length(table["embedding"])).as_py() or 0
            for table in (queries, vectors)
        )
        query_ids = queries["vec_id"].to_numpy()
        top_k = TopKInnerProducts(
            _to_matrix(queries["embedding"], width),
            k,
            query_ids if skip_own_id else None,
        )
        top_k.search(
            vectors["vec_id"].to_numpy(), _to_matrix(vectors["embedding"], width)
        )
        result_indices = np.nonzero(top_k.filled)
        return pa.table(
            {
                "query_id": query_ids[result_indices[0]],
                "vec_id": top_k.ids[result_indices],
                "score": top_k.scores[result_indices],
            }
        )

    def group_by_shard_and_block(df: DataFrame) -> GroupedData:
        # Both sides derive from ``probes``, so alias the columns to avoid ambiguous references.
        columns = (
            col(name).alias(name) for name in ("shard", "block", "vec_id", "embedding")
        )
        return df.select(*columns).groupBy("shard", "block")

    probed_shards = shards.join(probes.select("shard", "block").distinct(), "shard")
    output_schema = f"query_id bigint, vec_id bigint, score {numeric_type}"
    return (
        group_by_shard_and_block(probes)
        .cogroup(group_by_shard_and_block(probed_shards))
        .applyInArrow(search, output_schema)
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _select_top_k(results: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
