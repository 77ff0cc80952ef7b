"""DuckDB SQL for the queries in ``kmodes`` that do not fit a model."""

from cohortscope.queries.inputs_sql import nearest_mode_sql

PRESET_COSTS = f"""
    WITH curve AS (
        SELECT n_clusters AS k, sum(mismatches)::BIGINT AS cost,
            avg(mismatches) / 4 AS avg_dissim_per_feature
        FROM ({nearest_mode_sql("case_records", "id_registro", "n_clusters > 0")}) GROUP BY ALL),
    depths AS (
        SELECT *, arg_min(cost, k) OVER () * (max(k) OVER () - k)
            + arg_max(cost, k) OVER () * (k - min(k) OVER ())
            - cost * (max(k) OVER () - min(k) OVER ()) AS depth
        FROM curve)
    SELECT k, cost, avg_dissim_per_feature, row_number() OVER (ORDER BY cost, k) = 1 AS is_min,
        row_number() OVER (ORDER BY depth DESC, k) = 1 AS is_elbow
    FROM depths
"""
