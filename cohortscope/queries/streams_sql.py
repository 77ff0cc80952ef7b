"""DuckDB SQL for the output of the jobs in ``streams`` after all input is processed."""

from cohortscope.queries.inputs_sql import (
    MERGED_RECORDS,
    DISTINCT_UPDATES,
    PROFILE_MEANS,
    SCALED_UPDATES,
    nearest_centre_sql,
    nearest_mode_sql,
)

_SCORED = nearest_centre_sql(SCALED_UPDATES, "update_id")

SCORED_UPDATES = f"SELECT update_id, id_registro, cluster, sq_dist FROM ({_SCORED})"

UPDATE_PROFILE = (
    f"SELECT cluster, count(*) AS n, {PROFILE_MEANS} FROM ({_SCORED}) GROUP BY cluster"
)

DAILY_COSTS = f"""
    SELECT make_timestamp(epoch_us(updated_at))::DATE AS day, cluster, count(*) AS n,
        sum(mismatches)::BIGINT AS cost, avg(mismatches) / 4 AS avg_dissim_per_feature
    FROM ({nearest_mode_sql(DISTINCT_UPDATES, "update_id")}) WHERE updated_at IS NOT NULL GROUP BY ALL
"""

CURRENT_ASSIGNMENTS = f"""
    SELECT id_registro, update_id, cluster, mismatches
    FROM ({nearest_mode_sql(MERGED_RECORDS, "id_registro")})
"""
