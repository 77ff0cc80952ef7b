"""DuckDB SQL for the queries in ``features``."""

from cohortscope.queries.inputs_sql import (
    CLEAN_CASES,
    DECEASED_CASES,
    FEATURES,
    SCALED_COLUMNS,
    SCALED_CASES,
    SCALED_UPDATES,
    render_per_column,
    imputation_stats_sql,
    unpivot_sql,
    nullify_outliers_sql,
)

_FEATURE_NAMES = (
    f"""(SELECT unnest([{render_per_column(FEATURES, "'#'")}]) AS feature)"""
)
_COHORTS = {"A1": CLEAN_CASES, "A2": DECEASED_CASES}
_IMPUTED_COLUMNS = "edad, t_ingreso_desde_sintomas"

FEATURE_DIAGNOSTICS = " UNION ALL ".join(f"""
    SELECT '{cohort}' AS cohort, feature, count(variable) AS n_rows, count(value) AS n_values,
        avg(value) AS mean
    FROM {_FEATURE_NAMES} LEFT JOIN ({unpivot_sql(nullify_outliers_sql(cases), FEATURES)}) ON feature = variable
    GROUP BY feature
    """ for cohort, cases in _COHORTS.items())

SCALING_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{cohort}' AS cohort, feature, median, mean, stddev
    FROM {_FEATURE_NAMES} LEFT JOIN ({imputation_stats_sql(cases)}) USING (feature)
    """ for cohort, cases in _COHORTS.items())

MEDIAN_IMPUTED = f"""
    WITH fitted AS ({imputation_stats_sql(CLEAN_CASES)})
    SELECT id_registro, {render_per_column(_IMPUTED_COLUMNS, "#::DOUBLE AS #")},
        {render_per_column(_IMPUTED_COLUMNS, "coalesce(#, (SELECT median FROM fitted WHERE feature = '#')) AS #_imp")}
    FROM ({nullify_outliers_sql(CLEAN_CASES)})
"""

STANDARDIZED_CASES = f"SELECT id_registro, {SCALED_COLUMNS} FROM ({SCALED_CASES})"

STANDARDIZED_UPDATES = (
    f"SELECT update_id, id_registro, {SCALED_COLUMNS} FROM ({SCALED_UPDATES})"
)

FEATURE_CORRELATIONS = f"""
    WITH cells AS (
        SELECT id_registro, variable, value FROM ({unpivot_sql(nullify_outliers_sql(CLEAN_CASES), FEATURES)}))
    SELECT a.variable AS feature_a, b.variable AS feature_b, count(a.value + b.value) AS n,
        nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
    FROM cells a JOIN cells b USING (id_registro) GROUP BY ALL
"""
