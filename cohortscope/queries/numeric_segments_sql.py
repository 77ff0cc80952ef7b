"""DuckDB SQL for the queries in ``numeric_segments``."""

from cohortscope.queries.inputs_sql import (
    CASES_BY_CENTRE,
    CLEAN_CASES,
    DECEASED_CASES,
    FLAGS,
    MEASURES,
    MERGED_RECORDS,
    PROFILE_MEANS,
    SCALED_COLUMNS,
    clean_cases_sql,
    unpivot_sql,
    nearest_centre_sql,
    prevalence,
    scaled,
    silhouettes_sql,
)


def _segment_profile_sql(assignments_sql: str) -> str:
    return f"""
    SELECT cluster, row_number() OVER (ORDER BY count(*) DESC, cluster)::INT AS size_rank,
        count(*) AS n, {PROFILE_MEANS}
    FROM ({assignments_sql}) GROUP BY cluster
    """


def _segment_distribution_sql(group_column: str, group_expr: str) -> str:
    return f"""
    SELECT *, n / sum(n) OVER (PARTITION BY {group_column}) AS share,
        share * sum(n) OVER () / sum(n) OVER (PARTITION BY cluster) AS lift
    FROM (
        SELECT {group_expr} AS {group_column}, cluster, count(*) AS n
        FROM ({CASES_BY_CENTRE}) GROUP BY ALL)
    """


NEAREST_CENTRES = f"SELECT id_registro, cluster, sq_dist FROM ({CASES_BY_CENTRE})"

PREDICTIONS = f"SELECT id_registro, cluster, {MEASURES} FROM ({CASES_BY_CENTRE})"

SEGMENT_CENTROIDS = f"""
    SELECT cluster, variable AS feature, avg(value) AS value, count(*) AS n
    FROM ({unpivot_sql(CASES_BY_CENTRE, SCALED_COLUMNS)}) GROUP BY ALL
"""

SEGMENT_SILHOUETTES = f"""
    SELECT cluster, count(*) AS n, avg(score) AS silhouette,
        sum(sum(score)) OVER () / sum(count(*)) OVER () AS overall
    FROM ({silhouettes_sql(CASES_BY_CENTRE)}) GROUP BY cluster
"""

SEGMENT_PROFILE = _segment_profile_sql(CASES_BY_CENTRE)

DECEASED_PROFILE = _segment_profile_sql(
    nearest_centre_sql(scaled(DECEASED_CASES, DECEASED_CASES), "id_registro")
)

FLAG_PREVALENCE = f"""
    SELECT * EXCLUDE (n),
        prevalence * sum(n_known) OVER flags / nullif(sum(n_yes) OVER flags, 0) AS lift
    FROM ({prevalence(CASES_BY_CENTRE, "cluster", FLAGS)})
    WINDOW flags AS (PARTITION BY flag)
"""

SEGMENTS_BY_MUNICIPALITY = _segment_distribution_sql("municipio_res", "municipio_res")

SEGMENTS_BY_MONTH = _segment_distribution_sql(
    "month", "date_trunc('month', fecha_ingreso)::DATE"
)

_MERGED_BY_CENTRE = nearest_centre_sql(
    scaled(clean_cases_sql("merged"), CLEAN_CASES), "id_registro"
)

SEGMENT_MIGRATION = f"""
    WITH merged AS MATERIALIZED (FROM {MERGED_RECORDS}),
    facts AS (
        SELECT id_registro, update_id FROM merged
        UNION ALL BY NAME SELECT id_registro, cluster AS earlier FROM ({CASES_BY_CENTRE})
        UNION ALL BY NAME SELECT id_registro, cluster AS later FROM ({_MERGED_BY_CENTRE})),
    moves AS (
        SELECT max(earlier) AS from_cluster, max(later) AS to_cluster, max(update_id) AS update_id
        FROM facts GROUP BY id_registro)
    SELECT from_cluster, to_cluster, count(*) AS n, count(update_id) AS n_updated
    FROM moves GROUP BY ALL
"""
