"""Turn raw documents into token ids for training: python corpus_pipeline.py DATA_DIR OUTPUT_DIR"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from medtally.llm import stages
from medtally.llm.frames import Workspace
from medtally.llm.inputs import read_documents
from medtally.session import build_session

STAGES = [
    ("language_id", stages.filter_languages),
    ("near_duplicates", stages.deduplicate),
    ("decontamination", stages.decontaminate),
    ("personal_data", stages.redact),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``data_dir``.

    Each stage's output is checkpointed to shared storage, so losing an executor recomputes at most part of one stage.
    A checkpoint is deleted once the next one is complete.
    """
    workspace = Workspace(spark)
    docs = read_documents(spark, data_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = workspace.save(stage(spark, docs, data_dir))
        workspace.discard(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
