"""Upsert full-row changes into a keyed table, keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from cohortscope.operators.joins import lookup_join


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the latest record according to ``version_cols``.

    Spark applies a rank limit inside each map task, so a key that was changed millions of times
    still sends at most one row per task to the shuffle.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(
        *[desc(column) for column in version_cols]
    )
    ranked_df = df.withColumn("_rank", row_number().over(latest_first_window))
    return ranked_df.where("_rank = 1").drop("_rank")


def merge_latest(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``changes_df``, whose versions must be non-null, into a table with one row per key.

    Unversioned rows in ``target_df`` are overwritten by any change to their key. The result keeps
    the version columns, so it can be the target of a later merge, where replayed or stale changes
    have no effect.
    """
    dtypes = dict(changes_df.dtypes)
    missing_cols = [
        column for column in version_cols if column not in target_df.columns
    ]
    target_df = target_df.withColumns(
        {column: lit(None).cast(dtypes[column]) for column in missing_cols}
    )
    has_version = col(version_cols[0]).isNotNull()
    latest_df = get_latest_records(
        changes_df.unionByName(target_df.where(has_version)), keys, version_cols
    )
    changed_keys_df = changes_df.select(*keys).distinct()
    unchanged_df = lookup_join(
        target_df.where(~has_version), changed_keys_df, keys, "left_anti"
    )
    return latest_df.unionByName(unchanged_df)
