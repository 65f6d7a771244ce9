"""A merge-on-read Parquet table that supports upserts and deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditroll.plans.versions import apply_changes
from creditroll.sources.commits import CHANGES, FULL, Commits

MERGES_PER_COMPACTION = 64


class VersionedTable:
    """A table with ``keys``, an orderable ``version`` and a ``deleted`` flag. Reads use each key's highest version.

    A merge is idempotent and writes only the incoming rows, so its cost is independent of the table size.
    Deletes are retained as tombstones, so that late-arriving older versions cannot restore a row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        compact_after: int = MERGES_PER_COMPACTION,
    ) -> None:
        self._spark = spark
        self._commits = Commits(spark, path)
        self._keys = keys
        self._schema = schema
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._commits.live())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._write(df, FULL)

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, creating the table if needed."""
        n_live_commits = len(self._commits.live())
        self._write(df, CHANGES if n_live_commits else FULL)
        if n_live_commits >= self._compact_after:
            self.replace(self.versions())

    def versions(self) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        commit_dirs = self._commits.live()
        if len(commit_dirs) < 2:
            return self._scan(commit_dirs)
        return apply_changes(
            self._scan(commit_dirs[:1]), self._scan(commit_dirs[1:]), self._keys
        )

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        return self.versions().filter("NOT deleted").drop("version", "deleted")

    def _scan(self, commit_dirs: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{commit_dir}/rows" for commit_dir in commit_dirs)
        )

    def _write(self, df: DataFrame, commit_type: str) -> None:
        with self._commits.add(commit_type) as commit_dir:
            df.write.parquet(f"{commit_dir}/rows")
