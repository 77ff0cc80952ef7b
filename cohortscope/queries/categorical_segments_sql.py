"""DuckDB reference SQL for the queries in ``categorical_segments``."""

from cohortscope.queries.inputs_sql import (
    AS_FLAG,
    CASES_BY_CENTRE,
    CATEGORIES,
    CLEAN_CASES,
    COMORBIDITIES,
    FLAGS,
    PROFILE_MEANS,
    RECODED_RECORDS,
    RECORDS_BY_MODE,
    render_per_column,
    unpivot_sql,
    prevalence,
)

_SEGMENTS = f"(SELECT id_registro, cluster FROM ({RECORDS_BY_MODE}))"
_CHART_VARIABLES = f"{CATEGORIES}, sector, entidad_res, municipio_res"
_FLAGS_BY_SEX = f"""
    SELECT labels.sexo, {render_per_column(COMORBIDITIES, f"{AS_FLAG} AS #")}
    FROM case_records JOIN (SELECT id_registro, sexo FROM ({RECODED_RECORDS})) labels
        USING (id_registro)
"""


def _level_proportions_sql(assignments_sql: str, columns: str) -> str:
    return f"""
    WITH counts AS (
        SELECT variable, cluster, value AS level, count(*) AS members
        FROM ({unpivot_sql(assignments_sql, columns, "TEXT")}) WHERE value IS NOT NULL GROUP BY ALL)
    SELECT variable, cluster, level, coalesce(members, 0) AS n,
        n / sum(n) OVER (PARTITION BY variable, cluster) AS prop
    FROM (SELECT DISTINCT variable, cluster FROM counts)
    JOIN (SELECT DISTINCT variable, level FROM counts) USING (variable)
    LEFT JOIN counts USING (variable, cluster, level)
    """


def contingency_table_sql(observations_sql: str) -> str:
    """Build SQL for the contingency tables of ``a`` by ``b``, including zero-count cells.

    Each row also has its table's chi-squared statistic and Cramér's V.
    """
    return f"""
    WITH counts AS (
        SELECT variable_a, variable_b, a, b, count(*) AS members
        FROM ({observations_sql}) GROUP BY ALL),
    cells AS (
        SELECT variable_a, variable_b, a, b, total_a, coalesce(members, 0) AS observed,
            (sum(observed) OVER whole)::BIGINT AS total, total_a * total_b / total AS expected,
            least(count(DISTINCT a) OVER whole, count(DISTINCT b) OVER whole) - 1 AS freedom
        FROM (SELECT variable_a, variable_b, a, sum(members) AS total_a FROM counts GROUP BY ALL)
        JOIN (SELECT variable_a, variable_b, b, sum(members) AS total_b FROM counts GROUP BY ALL)
            USING (variable_a, variable_b)
        LEFT JOIN counts USING (variable_a, variable_b, a, b)
        WINDOW whole AS (PARTITION BY variable_a, variable_b))
    SELECT *,
        sum(pow(observed - expected, 2) / expected) OVER (PARTITION BY variable_a, variable_b)
            AS chi2,
        sqrt(chi2 / (total * nullif(freedom, 0))) AS cramers_v
    FROM cells
    """


_LABEL_PAIRS = f"""
    WITH labels AS (
        SELECT id_registro, variable, value
        FROM ({unpivot_sql(RECODED_RECORDS, ", ".join(["sexo", *FLAGS]), "TEXT")}))
    SELECT x.variable AS variable_a, y.variable AS variable_b, x.value AS a, y.value AS b
    FROM labels x JOIN labels y USING (id_registro) WHERE x.variable < y.variable
"""

_SEGMENT_PAIRS = f"""
    SELECT 'numeric' AS variable_a, 'categorical' AS variable_b, x.cluster AS a, y.cluster AS b
    FROM ({CASES_BY_CENTRE}) x JOIN {_SEGMENTS} y USING (id_registro)
"""

NEAREST_MODES = (
    f"SELECT id_registro, {CATEGORIES}, cluster, mismatches FROM ({RECORDS_BY_MODE})"
)

LEVEL_PROPORTIONS = _level_proportions_sql(RECORDS_BY_MODE, CATEGORIES)

OBSERVED_MODES = f"""
    SELECT cluster, (sum(n) // 4)::BIGINT AS n,
        {render_per_column(CATEGORIES, "first(level ORDER BY prop DESC, level) FILTER (variable = '#') AS #")}
    FROM ({LEVEL_PROPORTIONS}) GROUP BY cluster
"""

MODE_COSTS = f"""
    SELECT cluster_no AS cluster, count(mismatches) AS n,
        coalesce(sum(mismatches), 0)::BIGINT AS cost, avg(mismatches) / 4 AS avg_dissim_per_feature
    FROM preset_modes LEFT JOIN ({NEAREST_MODES}) members ON members.cluster = cluster_no
    WHERE n_clusters = 6 GROUP BY cluster_no
"""

TOP_LEVELS = f"""
    WITH shares AS (
        {_level_proportions_sql(f"FROM case_records JOIN {_SEGMENTS} USING (id_registro)", _CHART_VARIABLES)}),
    ranks AS (
        SELECT variable, level,
            row_number() OVER (PARTITION BY variable ORDER BY max(prop) DESC, level)::INT
                AS level_rank
        FROM shares GROUP BY variable, level)
    SELECT variable, level, level_rank, cluster, prop
    FROM shares JOIN ranks USING (variable, level) WHERE level_rank <= 10
"""

SEGMENT_OUTCOMES = f"""
    SELECT cluster, count(*) AS n, count(fecha_def) AS n_deceased, n_deceased / n AS deceased_share,
        {PROFILE_MEANS}
    FROM ({CLEAN_CASES}) JOIN {_SEGMENTS} USING (id_registro) GROUP BY cluster
"""

SEGMENT_CROSSTAB = f"""
    SELECT a AS numeric_cluster, b AS categorical_cluster, observed AS n,
        observed / total_a AS prop, cramers_v
    FROM ({contingency_table_sql(_SEGMENT_PAIRS)})
"""

LABEL_ASSOCIATIONS = f"""
    SELECT variable_a, variable_b, max(total) AS n, max(chi2) AS chi2, max(cramers_v) AS cramers_v
    FROM ({contingency_table_sql(_LABEL_PAIRS)}) GROUP BY ALL
"""

PREVALENCE_BY_SEX = prevalence(_FLAGS_BY_SEX, "sexo", COMORBIDITIES)
