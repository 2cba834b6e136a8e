"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the landing directory.
All stages except the last preserve the document schema.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.llm.credentials import redact_secrets
from carbonpanel.llm.mixing import assign_cyclic_weights, mix_documents
from carbonpanel.llm.packing import assemble_sequences, pack_documents
from carbonpanel.llm.queries import toxicity_model
from carbonpanel.llm.simhash import drop_near_duplicates
from carbonpanel.llm.tables import read_documents
from carbonpanel.llm.toxicity import drop_toxic
from carbonpanel.session import open_session
from carbonpanel.storage import scratch
from carbonpanel.storage.files import Folder


def toxicity(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on their labels."""
    return drop_toxic(docs_df, toxicity_model(docs_df, data_dir))


def near_duplicates(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs_df, shingle_words=4, max_distance=4)


def secrets(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a placeholder without dropping any documents."""
    return redact_secrets(docs_df)


def mixing(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample to source weights 1, 2, 3, 1, ... Copies keep their original ID."""
    return mix_documents(docs_df, assign_cyclic_weights(docs_df))


def packing(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including upsampled copies.

    Returns one row per chunk, with its token IDs and position.
    """
    return pack_documents(docs_df)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by
    the next stage, so losing an executor never recomputes a completed stage. Each checkpoint is
    deleted once the next stage finishes.
    """
    docs_df = read_documents(spark, data_dir)
    previous_dir = None
    for name, stage in STAGES:
        checkpoint_dir = scratch.scratch_folder(spark, name)
        with scratch.ScratchScope():
            docs_df = scratch.store_in(checkpoint_dir, stage(spark, docs_df, data_dir))
        if previous_dir:
            previous_dir.release()
        previous_dir = checkpoint_dir
    return docs_df


def write_sequences(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Run all stages and write one row per sequence to `output_dir`, which must not exist."""
    if Folder(spark, output_dir).exists():
        raise FileExistsError(f"{output_dir} exists already")
    with scratch.ScratchScope():
        assemble_sequences(run(spark, data_dir)).write.parquet(output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    write_sequences(open_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
