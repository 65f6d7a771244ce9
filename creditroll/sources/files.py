"""Helpers for directories, marker files and safe overwrites on any file system Spark is configured for."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Matches everything that a completed or interrupted job leaves in its output directory.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*.crc,status=*}"
_BATCH_BYTES_PER_CORE = 512 * 2**20

_paths_created_this_run: set[str] = set()


class HadoopPath:
    """A path on a local disk, HDFS or an object store. For metadata only; use Spark to read and write data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path, self._glob_filter(pattern))
        return sorted(entry.getPath().getName() for entry in entries)

    def holds_only(self, pattern: str) -> bool:
        """Return whether this is a directory whose entries all match a glob pattern."""
        matching_entries = (
            self._files.globStatus(self._new_path(self._path, pattern)) or ()
        )
        return len(matching_entries) >= len(self._files.listStatus(self._path))

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_folder(self) -> None:
        """Create a new directory and register it as safe for this run to delete."""
        if self.exists():
            raise FileExistsError(str(self))
        self._files.mkdirs(self._path)
        _paths_created_this_run.add(str(self))

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self.create_folder()
        self._files.deleteOnExit(self._path)

    def remove_if_own(self) -> None:
        """Delete this directory only if :meth:`create_folder` created it in this run."""
        if str(self) in _paths_created_this_run:
            _paths_created_this_run.remove(str(self))
            self._files.delete(self._path, True)


def bounded_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader with a capped micro-batch size, so an interruption during a backlog loses little work."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` contains anything other than previous Spark output."""
    output_dir = HadoopPath(df.sparkSession, path)
    if output_dir.exists() and not output_dir.holds_only(_SPARK_OUTPUT_GLOB):
        raise FileExistsError(
            f"{path} holds files that no job wrote, so it is not replaced."
        )
    return df.write.mode("overwrite")


def overwrite_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and read it back."""
    safe_overwrite_writer(df, path).parquet(
        path, partitionBy=list(partition_cols) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_no_path_overlap(
    spark: SparkSession, input_path: str, *output_paths: str
) -> None:
    """Raise ``ValueError`` if overwriting any output path would delete the job's input."""
    qualified_input = f"{HadoopPath(spark, input_path)}/"
    for output_path in output_paths:
        if qualified_input.startswith(
            str(HadoopPath(spark, output_path)).rstrip("/") + "/"
        ):
            raise ValueError(
                f"The output {output_path} contains the input {input_path}."
            )
