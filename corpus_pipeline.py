"""Build training sequences from raw documents: toxicity filtering, exact and near dedup, decontamination, packing.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. Filter stages
preserve all input columns, regardless of name. Null text is treated as an empty string, and empty
input produces empty output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemill import cli
from tidemill.llm import (
    decontamination,
    exact_duplicates,
    jobs,
    near_duplicates,
    toxicity,
)
from tidemill.sources.datasets import read, read_repartitioned
from tidemill.sources.folder import Folder, escape_glob
from tidemill.workspace import resolve_work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_classifier(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest ID. Identical rows are also deduplicated."""
    return exact_duplicates.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Identical rows are also deduplicated."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item in ``sf_dir``."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return a manifest of each piece's position in sequences of up to 2048 tokens."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet.

    Pass the ``work_dir`` of an interrupted run to resume after its last completed stage.
    """
    return _apply_stages(STAGES, spark, sf_dir, work_dir)


def training_sequences(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Like :func:`run`, but return each sequence's token IDs. Reuses any filter checkpoints in ``work_dir``."""
    assembly_stage = (
        "sequences",
        lambda spark, docs, sf_dir: jobs.build_token_sequences(docs),
    )
    return _apply_stages([*STAGES[:-1], assembly_stage], spark, sf_dir, work_dir)


def _apply_stages(
    stages: list[tuple[str, Callable]],
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None,
) -> DataFrame:
    work_dir = resolve_work_folder(spark, work_dir)
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in stages:
        stage_dir = Folder(spark, f"{work_dir}/{name}")
        completed_attempts = [
            attempt
            for attempt in stage_dir.names("*")
            if stage_dir.has(f"{attempt}/_SUCCESS")
        ]
        path = f"{stage_dir.path}/{min(completed_attempts, default=uuid.uuid4().hex)}"
        if not completed_attempts:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(escape_glob(path))
    return docs


if __name__ == "__main__":
    cli.main(offered={"run": run, "training_sequences": training_sequences})
