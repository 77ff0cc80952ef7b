"""SparkSession configuration helpers. The library also works with any caller-provided session."""

import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The jobs run many short queries on pre-aggregated tables, so per-query overhead matters.
LOW_OVERHEAD_SETTINGS = {
    # Reuse generated classes and their JIT-compiled code across queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own JARs, so generated code needs no per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Do not capture a Python stack trace for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a low-overhead session builder. The deployment sets master, memory and directories."""
    return SparkSession.builder.appName(app_name).config(map=LOW_OVERHEAD_SETTINGS)


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with ``spark``'s config plus ``overrides``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(key) != value:
            # A builder can leave application-level configs here, which cannot be set per session.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a batch or streaming DataFrame to ``spark`` so later operations use its config."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
