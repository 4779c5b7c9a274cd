"""Write job outputs: tables, forecast files and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplycast.sources.csv_files import CSV_DIALECT
from supplycast.sources.storage import Storage, new_staging_path

log = logging.getLogger(__name__)


class JobOutput:
    """Writer for a job's output directory.

    Each output has its own path in the directory and is overwritten on rerun. The directory and its
    other contents are preserved. If no directory is given, a new one under the checkpoint directory is used.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> None:
        self.spark = spark
        self.job = job_name
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else new_staging_path(spark, job_name)
        )
        log.info("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``NAME.parquet`` and read it back as a DataFrame."""
        path = self.path(f"{name}.parquet")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def csv(self, name: str, df: DataFrame) -> None:
        """Write the directory ``NAME.csv``. Sort order is preserved when part files are read in filename order."""
        df.write.mode("overwrite").options(**CSV_DIALECT).csv(self.path(f"{name}.csv"))

    def forecast_file(
        self, df: DataFrame, name: str = "forecast", column: str = "predicted_weight"
    ) -> None:
        """Write one value per forecast task under the header ``ID,<column>``, sorted by ID."""
        self.csv(name, df.selectExpr("id AS ID", column).orderBy("ID"))

    def variant_files(self, variants_df: DataFrame) -> None:
        """Write forecasts partitioned by variant to ``variants/variant=NAME`` in a single Spark job.

        Dynamic partition overwrite preserves existing variants that are not in ``variants_df``.
        """
        sorted_df = variants_df.selectExpr(
            "variant", "id AS ID", "predicted_weight"
        ).orderBy("variant", "ID")
        writer = sorted_df.write.mode("overwrite").options(
            **CSV_DIALECT, partitionOverwriteMode="dynamic"
        )
        writer.partitionBy("variant").csv(self.path("variants"))

    def report(self, results: Mapping[str, Any]) -> None:
        """Write ``report.json`` and log it."""
        report_json = json.dumps(results, indent=2, default=str)
        Storage(self.spark).write_text(self.path("report.json"), report_json + "\n")
        log.info("%s report: %s", self.job, report_json)


def collect_records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small, fixed-size summary DataFrame as a list of dicts for a report."""
    return [row.asDict() for row in summary_df.collect()]


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few model training records, such as tuning trials or a loss curve."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
