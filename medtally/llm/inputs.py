"""Load corpus tables and public tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from medtally.llm.pieces import PieceModel
from medtally.sources import folders

_SMALL_PARTITION_BYTES = 4 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning to use every core only if it is small and has fewer files than cores."""
    docs = table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    file_system, path = folders.resolve_hadoop_path(
        spark, f"{data_dir}/documents.parquet"
    )
    if (
        len(docs.inputFiles()) < num_cores
        and file_system.getContentSummary(path).getLength()
        < num_cores * _SMALL_PARTITION_BYTES
    ):
        return docs.repartition(num_cores, "doc_id")
    return docs


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model with a 32,000-piece vocabulary."""
    return PieceModel.load(get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
