"""Session settings and shared storage locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  They are applied by ``build_session``
# (used by the command line and the tests); on a managed cluster they belong
# in the cluster's defaults.
RECOMMENDED_CONF = {
    # Re-plan at runtime from measured sizes: broadcast small join sides,
    # coalesce tiny shuffle partitions and split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dates are calendar dates and timestamps have no time zone; pin the
    # session zone anyway so text formatting never depends on the host.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Answer MIN / MAX / COUNT of a whole table from Parquet footers.
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "orderlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared folder for lineage cuts (``spark.checkpoint.dir``).

    Returns None when the session names no such folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of stored report tables (the session's warehouse)."""
    return spark.conf.get("spark.sql.warehouse.dir")
