"""Version-based deduplication and upserts.

Each row has an orderable ``version`` derived from the data rather than from arrival order. Applying
changes is therefore idempotent, and late-arriving changes produce the same result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditroll.plans.ordering import first_per_group


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest version for each key."""
    return first_per_group(df, keys, ["version DESC"])


def _drop_superseded(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], comparison_op: str
) -> DataFrame:
    other_versions_df = other_df.selectExpr(
        *(f"{column} AS rival_{column}" for column in (*keys, "version"))
    )
    key_condition = " AND ".join(f"{key} = rival_{key}" for key in keys)
    return df.join(
        other_versions_df,
        expr(f"{key_condition} AND rival_version {comparison_op} version"),
        "left_anti",
    )


def effective_changes(
    base_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, unless ``base_df`` already has the same or a newer version."""
    return _drop_superseded(get_latest_records(changes_df, keys), base_df, keys, ">=")


def apply_changes(
    base_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes_df`` into ``base_df``, keeping the latest row for each key.

    The joins use only keys and versions, so a small change set does not shuffle ``base_df``.
    """
    max_versions_df = changes_df.groupBy(*keys).agg(expr("max(version) AS version"))
    return _drop_superseded(base_df, max_versions_df, keys, ">").unionByName(
        effective_changes(base_df, changes_df, keys)
    )
