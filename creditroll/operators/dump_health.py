"""Data quality metrics for dump files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditroll.plans.skew import salted_join
from creditroll.sources.dumps import STATUSES, ends_with_root_close_tag


def summarize_dump_health(dump_files: DataFrame, records: DataFrame) -> DataFrame:
    """Report each file's record counts by status, its duplicates across all files, and whether its XML root is closed."""
    usable_counts = (
        records.filter("status = 'usable'")
        .groupBy("page_id", "file_id")
        .agg(expr("count(*) AS n_copies"))
    )
    duplicate_pages = (
        usable_counts.groupBy("page_id")
        .agg(expr("sum(n_copies) AS n"))
        .filter("n > 1")
        .select("page_id")
    )
    duplicate_counts = (
        salted_join(usable_counts, duplicate_pages, ["page_id"], salt_by="file_id")
        .groupBy("file_id")
        .agg(expr("sum(n_copies) AS n_repeated"))
    )
    status_counts = records.groupBy("file_id").agg(
        expr("count(*) AS n_records"),
        *(expr(f"count_if(status = '{status}') AS n_{status}") for status in STATUSES),
    )
    return (
        dump_files.selectExpr("file_id", f"{ends_with_root_close_tag('xml')} AS closed")
        .join(status_counts, "file_id", "left")
        .join(duplicate_counts, "file_id", "left")
        .fillna(0)
        .selectExpr("* EXCEPT (closed)", "closed")
    )
