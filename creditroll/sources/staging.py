"""Stage tables of raw file contents as files, for jobs that read from directories."""

from pyspark.sql import DataFrame

from creditroll.plans.scratch import scratch_path
from creditroll.plans.sizing import repartition_if_small
from creditroll.sources.bundles import write_bundles
from creditroll.sources.dumps import DUMP_SEPARATOR
from creditroll.sources.packed_csv import QUOTE_ESCAPE, write_packed_csv


def stage_dumps(dump_files: DataFrame) -> str:
    """Write the ``xml`` values to a new staging directory and return its path.

    Each task concatenates its dumps, which avoids opening a file for every small export.
    """
    staging_dir = scratch_path(dump_files.sparkSession, "dumps")
    dumps = repartition_if_small(dump_files.select("xml").filter("xml IS NOT NULL"))
    dumps.selectExpr(f"'{DUMP_SEPARATOR}' || xml").write.text(staging_dir)
    return staging_dir


def stage_records(packed_films: DataFrame, escape: str = QUOTE_ESCAPE) -> str:
    """Write packed film records as CSV part files to a new staging directory and return its path."""
    staging_dir = scratch_path(packed_films.sparkSession, "records")
    write_packed_csv(
        repartition_if_small(packed_films), staging_dir, parts=None, escape=escape
    )
    return staging_dir


def stage_texts(report_files: DataFrame, column: str) -> str:
    """Write the reports or title directories in ``column`` as bundles to a staging directory and return its path."""
    staging_dir = scratch_path(report_files.sparkSession, column)
    write_bundles(report_files, column, staging_dir)
    return staging_dir
