"""Readers for the corpus tables in a landing directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic), `pages` (page_id, url,
html) and `conversations` (conv_id, turn, role, text). Each may have additional columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.sources.tables import landed_path
from carbonpanel.storage.files import Folder

SMALL_TABLE_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landed Parquet table with all of its columns."""
    return spark.read.parquet(landed_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table for compute-heavy processing.

    A small single-file table would run on one core, so it is repartitioned across all cores.
    """
    documents = read_table(spark, data_dir, "documents")
    files = documents.inputFiles()
    if len(files) == 1 and Folder(spark, files[0]).size_bytes() <= SMALL_TABLE_BYTES:
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents
