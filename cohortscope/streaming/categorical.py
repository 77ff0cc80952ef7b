"""Streaming categorical segmentation of case records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cohortscope.functions.sql import to_aliased_columns
from cohortscope.operators.cleaning import Catalog, recode_categories
from cohortscope.operators.kmodes import KModesModel, with_mismatch_rate
from cohortscope.operators.prototypes import CLUSTER
from cohortscope.plans.updates import IS_VALID
from cohortscope.registry import (
    CASE_ID,
    CATEGORIES,
    UPDATE_ID,
    UPDATE_ORDER,
    UPDATED_AT,
)
from cohortscope.small_tables import create_local_df
from cohortscope.sources.upsert_table import UpsertTable
from cohortscope.streaming.runner import StreamOptions, deduplicate_messages, start

_SECONDS_PER_DAY = 86_400
_DAILY_SCHEMA = f"day date, {CLUSTER} int, n bigint, cost bigint, batch bigint"


def start_daily_cost(
    updates: DataFrame,
    catalog: Catalog,
    model: KModesModel,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Aggregate record counts and mismatches by UTC update date and segment.

    Late-arriving rows update the totals for their original date.
    """
    spark = updates.sparkSession
    table = _daily_table(spark, output_dir)
    table.initialize(create_local_df(spark, [], _DAILY_SCHEMA))
    # Derive the date from epoch seconds so it is independent of the session time zone.
    day = f"date_from_unix_date(int(floor(unix_seconds({UPDATED_AT}) / {_SECONDS_PER_DAY})))"
    labelled = _assign_clusters(updates.dropna(subset=[UPDATED_AT]), catalog, model)
    labelled = labelled.selectExpr(UPDATE_ID, f"{day} AS day", CLUSTER, "mismatches")
    grouped = deduplicate_messages(labelled, UPDATE_ID, options).groupBy("day", CLUSTER)
    totals = grouped.agg(
        *to_aliased_columns({"n": "count(*)", "cost": "sum(mismatches)"})
    )

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )

    return start(totals, upsert_totals, output_dir, options, "update")


def daily_costs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current cost metrics for each day and segment."""
    return with_mismatch_rate(
        _daily_table(spark, output_dir).read().drop("batch"), len(CATEGORIES)
    )


def start_assignment_upsert(
    updates: DataFrame,
    records: DataFrame,
    catalog: Catalog,
    model: KModesModel,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert each case's segment assignment into a table initialized from ``records``.

    The latest update wins regardless of arrival order, so duplicate deliveries are harmless and the
    stream is stateless.
    """
    spark = updates.sparkSession
    table = _assignment_table(spark, output_dir)
    null_columns = to_aliased_columns(
        {UPDATED_AT: "timestamp(NULL)", UPDATE_ID: "bigint(NULL)"}
    )
    initial_assignments = _assign_clusters(records, catalog, model)
    table.initialize(
        initial_assignments.select(CASE_ID, *null_columns, CLUSTER, "mismatches")
    )
    changes = _assign_clusters(updates.where(IS_VALID), catalog, model)
    changes = changes.select(CASE_ID, *UPDATE_ORDER, CLUSTER, "mismatches")
    return start(changes, table.upsert, output_dir, options)


def current_assignments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each case's current segment and the ID of the update that produced it, if any."""
    return _assignment_table(spark, output_dir).read().drop(UPDATED_AT)


def _assign_clusters(
    records: DataFrame, catalog: Catalog, model: KModesModel
) -> DataFrame:
    return model.transform(recode_categories(records, model.columns, catalog))


def _daily_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/daily_cost", ["day", CLUSTER], ["batch"])


def _assignment_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/assignments", [CASE_ID], UPDATE_ORDER)
