"""SparkSession factory for the CLI and scripts."""

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark renders the full query plan after every stage, and the markup rules produce large plans.
    "spark.sql.ui.explainMode": "simple",
    # A single search generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a session with this package's defaults. ``master`` defaults to the one set by ``spark-submit``.

    Using this factory is optional: every function in the package takes its session from its arguments.
    """
    builder = SparkSession.builder.appName("creditroll")
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULTS | settings).getOrCreate()
