"""Hadoop file system helpers and staging of intermediate tables in the shared checkpoint directory."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from supplycast.errors import SupplycastError

_STEP_STAGES: ContextVar[list[str] | None] = ContextVar("step_stages", default=None)

# Storage path of each DataFrame returned by materialize or checkpoint in this application.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class Storage:
    """Small-file and directory operations on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def version(self, path: str) -> str:
        """Hash the names, sizes and modification times of a file or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        files = fs.listFiles(hadoop_path, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(
                (
                    status.getPath().getName(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(entries)).encode()).hexdigest()

    def first_bytes(self, path: str, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` from the start of a file, decompressing it if needed."""
        fs, hadoop_path = self._locate(path)
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._configuration
        )
        codec = codec_factory.getCodec(hadoop_path)
        with closing(
            codec.createInputStream(fs.open(hadoop_path))
            if codec
            else fs.open(hadoop_path)
        ) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def read_text(self, path: str) -> str:
        """Read a small text file, such as a report or a model."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, path: str, data: bytes) -> None:
        """Write a small file, creating parent directories as needed."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(data)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, creating parent directories as needed."""
        self.write_bytes(path, text.encode())

    def join_files(self, path: str, header: bytes, part_paths: Iterable[str]) -> None:
        """Concatenate ``header`` and the part files into one file, without writing a checksum sidecar file."""
        fs, hadoop_path = self._locate(path)
        if fs.getScheme() == "file":
            fs = self._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
                self._configuration
            ).getRaw()
        with closing(fs.create(hadoop_path)) as output_stream:
            output_stream.write(header)
            for part_fs, part_path in map(self._locate, part_paths):
                with closing(part_fs.open(part_path)) as input_stream:
                    input_stream.transferTo(output_stream)

    def discard(self, path: str) -> None:
        """Recursively delete a file or directory created by this application."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def discard_at_exit(self, path: str) -> None:
        """Mark a directory created by this application for deletion on exit."""
        fs, hadoop_path = self._locate(path)
        fs.deleteOnExit(hadoop_path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session, where all tasks run on one machine, falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise SupplycastError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="supplycast-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/supplycast/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def stages_for_one_step(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized within this context when it exits, rather than at application shutdown."""
    staging_paths = []
    token = _STEP_STAGES.set(staging_paths)
    try:
        yield
    finally:
        _STEP_STAGES.reset(token)
        for path in staging_paths:
            Storage(spark).discard(path)


def _register_materialized(materialized_df: DataFrame, path: str) -> DataFrame:
    """Register a materialized DataFrame's path for cleanup when the current step or the application ends."""
    if (staging_paths := _STEP_STAGES.get()) is None:
        Storage(materialized_df.sparkSession).discard_at_exit(path)
    else:
        staging_paths.append(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet under the checkpoint directory and read it back, so it is computed only once.

    This truncates the lineage and is resilient to executor loss. Downstream steps benefit from
    column pruning and plan their joins using the table's actual size.
    """
    spark = frame.sparkSession
    path = new_staging_path(spark, "stage")
    frame.write.parquet(path)
    return _register_materialized(spark.read.schema(frame.schema).parquet(path), path)


def materialize_in_buckets(
    frame: DataFrame, join_key: str, num_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so that a join on ``join_key`` alone shuffles only the other side.

    Each task writes one file per bucket for which it has rows. Spark reads bucketing metadata only from the
    catalog, so the table is registered there until it has been loaded as a DataFrame.
    """
    spark = frame.sparkSession
    path = new_staging_path(spark, "stage")
    table_name = f"supplycast_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    frame.write.bucketBy(num_buckets, join_key).saveAsTable(
        table_name, "parquet", path=Storage(spark).qualified(path)
    )
    try:
        return _register_materialized(spark.table(table_name), path)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve the DataFrame's partitioning."""
    sc = frame.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(frame.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    checkpointed_df = frame.checkpoint()
    _MATERIALIZED_PATHS[checkpointed_df] = (
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    Storage(frame.sparkSession).discard_at_exit(_MATERIALIZED_PATHS[checkpointed_df])
    return checkpointed_df


def release(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize` or :func:`checkpoint`; ignore other DataFrames."""
    for frame in frames:
        if path := _MATERIALIZED_PATHS.pop(frame, None):
            Storage(frame.sparkSession).discard(path)
