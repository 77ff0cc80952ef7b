"""DuckDB SQL for the queries in ``kmeans`` that do not fit a model."""

from cohortscope.queries.inputs_sql import (
    SCALED_CASES,
    nearest_centre_sql,
    silhouettes_sql,
)

PRESET_SILHOUETTES = f"""
    SELECT *, row_number() OVER (ORDER BY round(silhouette, 12) DESC NULLS LAST, k) = 1 AS chosen
    FROM (
        SELECT n_clusters AS k, count(DISTINCT cluster)::INT AS n_used, sum(sq_dist) AS cost,
            avg(score) AS silhouette
        FROM ({silhouettes_sql(nearest_centre_sql(SCALED_CASES, "id_registro", "n_clusters > 0"))})
        GROUP BY ALL)
"""
