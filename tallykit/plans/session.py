"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# JVM case mapping follows the default locale; a Turkic locale would lower-case
# "I" to a dotless i. Jobs pin a neutral locale so lower-casing is the Unicode
# default mapping on every executor.
NEUTRAL_LOCALE_OPTS = "-Duser.language=en -Duser.country=US"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.driver.extraJavaOptions": NEUTRAL_LOCALE_OPTS,
    "spark.executor.extraJavaOptions": NEUTRAL_LOCALE_OPTS,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tallykit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with UTC time, AQE and a neutral JVM locale.

    Settings already present in the cluster's defaults (shuffle partitions,
    memory, checkpoint folder) are left to the cluster; ``conf`` overrides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
