"""Staging tables in the cluster's shared checkpoint directory.

Results read by multiple jobs are materialized once as Parquet. This truncates lineage, protects against
executor loss, and gives Spark accurate size statistics for choosing broadcast joins.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from medtally.sources import folders


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="medtally-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class Staging:
    """A staging directory for one job's intermediate tables.

    When used as a context manager, it deletes the directory on exit. Otherwise the tables are retained,
    like checkpoints, for DataFrames that still depend on them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_staging_path(spark, "staging")
        self._paths: dict[DataFrame, str] = {}

    def new_path(self) -> str:
        """Return a unique path under the staging directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        df.write.parquet(path)
        staged_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[staged_df] = path
        return staged_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``save``. They must not be read afterwards."""
        for table in tables:
            self._remove(self._paths.pop(table))

    def close(self) -> None:
        """Delete the staging directory and all tables in it."""
        self._remove(self._folder)

    def _remove(self, staging_path: str) -> None:
        file_system, hadoop_path = folders.resolve_hadoop_path(
            self._spark, staging_path
        )
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a staging table so that it can be reused without recomputation."""
    return Staging(df.sparkSession).save(df)
