"""Read the tables of a corpus directory and define the holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` Parquet table from ``input_dir``."""
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def held_out(num_folds: int = 4, fold: int = 2) -> Column:
    """Return whether a document is held out from training for evaluation. By default a quarter are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
