"""DuckDB SQL for the intermediate tables shared across queries.

These statements are written for clarity, not speed, and share no code with the Spark jobs.
"""

COMORBIDITIES = [
    "diabetes",
    "epoc",
    "asma",
    "inmusupr",
    "hipertension",
    "cardiovascular",
    "obesidad",
    "renal_cronica",
    "tabaquismo",
]
SEVERITY_FLAGS = ["neumonia", "intubado", "uci"]
FLAGS = COMORBIDITIES + SEVERITY_FLAGS
CATEGORIES = "sexo, diabetes, hipertension, obesidad"
FEATURES = "edad, t_ingreso_desde_sintomas, score_comorbilidades, score_gravedad"
INTERVALS = "t_ingreso_desde_sintomas, t_def_desde_ingreso, t_def_desde_sintomas"
MEASURES = f"edad, {INTERVALS}, score_comorbilidades, score_gravedad"
SCALED_COLUMNS = "z_edad, z_ingreso, z_comorb, z_gravedad"
PROFILE_MEANS = """
    avg(edad) AS edad_mean, avg(t_ingreso_desde_sintomas) AS t_ingreso_mean,
    avg(t_def_desde_ingreso) AS t_def_ing_mean, avg(t_def_desde_sintomas) AS t_def_sint_mean,
    avg(score_comorbilidades) AS comorb_mean, avg(score_gravedad) AS gravedad_mean
"""


def render_per_column(
    columns: str | list[str], template: str, separator: str = ", "
) -> str:
    """Render ``template`` once per column, replacing ``#`` with the column name."""
    names = columns.split(", ") if isinstance(columns, str) else columns
    return separator.join(template.replace("#", name) for name in names)


AS_DATE = """CASE
    WHEN regexp_matches(#, '^0000-|/0000$') THEN NULL
    WHEN regexp_full_match(#, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(#, '%Y-%m-%d')
    WHEN regexp_full_match(#, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(#, '%m/%d/%Y')
END::DATE"""
AS_NUMBER = "try_cast(regexp_replace(#, '[^0-9.-]', '', 'g') AS DOUBLE)"
AS_FLAG = """CASE
    WHEN regexp_full_match(upper(trim(#, ' ')), 'SI|0*1([.]0*)?') THEN 1
    WHEN regexp_full_match(upper(trim(#, ' ')), 'NO|0*2([.]0*)?') THEN 0
END::DOUBLE"""
AS_LABEL = """coalesce((SELECT min(code_label) FROM code_catalog
    WHERE field_name = '#' AND raw_code = upper(trim(#, ' '))), 'UNKNOWN') AS #"""
AS_PLAUSIBLE_INTERVAL = "CASE WHEN # BETWEEN -30 AND 400 THEN # END"


def parse_cases_sql(records: str) -> str:
    """Build SQL that parses the ``records`` table and flags invalid rows without dropping them."""
    return f"""
    SELECT *,
        (fecha_ingreso - fecha_sintomas)::INT AS t_ingreso_desde_sintomas,
        (fecha_def - fecha_ingreso)::INT AS t_def_desde_ingreso,
        (fecha_def - fecha_sintomas)::INT AS t_def_desde_sintomas,
        {render_per_column(COMORBIDITIES, "coalesce(#, 0)", " + ")} AS score_comorbilidades,
        {render_per_column(SEVERITY_FLAGS, "coalesce(#, 0)", " + ")} AS score_gravedad,
        coalesce(edad < 0 OR edad > 120, false) AS bad_age,
        coalesce(fecha_sintomas > fecha_ingreso, false) AS bad_date_order
    FROM (
        SELECT * REPLACE (
            {render_per_column("edad", f"{AS_NUMBER} AS #")},
            {render_per_column("fecha_sintomas, fecha_ingreso, fecha_def", f"{AS_DATE} AS #")},
            {render_per_column(FLAGS, f"{AS_FLAG} AS #")})
        FROM {records})
    """


def clean_cases_sql(records: str) -> str:
    """Build SQL for the typed rows of the ``records`` table that pass age and date validation."""
    return f"SELECT * FROM ({parse_cases_sql(records)}) WHERE NOT bad_age AND NOT bad_date_order"


def nullify_outliers_sql(cases: str) -> str:
    """Build SQL that sets out-of-range intervals in ``cases`` to null."""
    return f"SELECT * REPLACE ({render_per_column(INTERVALS, f'{AS_PLAUSIBLE_INTERVAL} AS #')}) FROM ({cases})"


def unpivot_sql(cases: str, columns: str, value_type: str = "DOUBLE") -> str:
    """Build SQL that unpivots ``columns`` to ``variable`` and ``value``, keeping input columns."""
    entries = render_per_column(
        columns, "{'variable': '#', 'value': #::" + value_type + "}"
    )
    return f"SELECT *, unnest([{entries}], recursive := true) FROM ({cases})"


def imputation_stats_sql(cases: str) -> str:
    """Build SQL for each feature's lower median and post-imputation mean and standard deviation."""
    return f"""
    WITH cells AS (SELECT variable, value FROM ({unpivot_sql(nullify_outliers_sql(cases), FEATURES)})),
    medians AS (
        SELECT variable,
            list(value ORDER BY value NULLS LAST)[greatest((count(value) + 1) // 2, 1)] AS median
        FROM cells GROUP BY ALL)
    SELECT variable AS feature, median, avg(coalesce(value, median)) AS mean,
        CASE WHEN min(value) = max(value) THEN 0
            ELSE stddev_samp(coalesce(value, median)) END AS stddev
    FROM cells JOIN medians USING (variable) GROUP BY ALL
    """


def scaled(cases: str, training_cases: str) -> str:
    """Build SQL that adds z-scores to ``cases`` using statistics from ``training_cases``."""

    def z_score_expr(feature: str, alias: str) -> str:
        value = (
            render_per_column(feature, AS_PLAUSIBLE_INTERVAL)
            if feature in INTERVALS
            else feature
        )
        median, mean, stddev = (
            f"(SELECT {statistic} FROM fitted WHERE feature = '{feature}')"
            for statistic in ("median", "mean", "nullif(stddev, 0)")
        )
        return (
            f"coalesce((coalesce({value}, {median}) - {mean}) / {stddev}, 0) AS {alias}"
        )

    z_scores = ", ".join(
        map(z_score_expr, FEATURES.split(", "), SCALED_COLUMNS.split(", "))
    )
    return f"WITH fitted AS ({imputation_stats_sql(training_cases)}) SELECT *, {z_scores} FROM ({cases})"


def nearest_centre_sql(
    cases: str, key: str, preset_filter: str = "n_clusters = 4"
) -> str:
    """Build SQL that assigns scaled cases to their nearest centroid in each selected preset."""
    return f"""
    SELECT cases.*, n_clusters, cluster_no AS cluster,
        {render_per_column(SCALED_COLUMNS, "pow(cases.# - centres.#, 2)", " + ")} AS sq_dist
    FROM ({cases}) cases JOIN preset_centres centres ON {preset_filter}
    QUALIFY row_number() OVER (PARTITION BY {key}, n_clusters ORDER BY sq_dist, cluster_no) = 1
    """


def silhouettes_sql(assignments: str) -> str:
    """Build SQL for per-case silhouette scores, using each cluster's means and variances."""
    return f"""
    WITH assigned AS ({assignments}),
    shapes AS (
        SELECT n_clusters, cluster AS target, count(*) AS size,
            {render_per_column(SCALED_COLUMNS, "avg(#) AS mean_#")}, {render_per_column(SCALED_COLUMNS, "var_pop(#)", " + ")} AS variance
        FROM assigned GROUP BY ALL),
    reach AS (
        SELECT *, variance + {render_per_column(SCALED_COLUMNS, "pow(# - mean_#, 2)", " + ")} AS distance
        FROM assigned JOIN shapes USING (n_clusters)),
    terms AS (
        SELECT id_registro, n_clusters, cluster, sq_dist,
            min(distance * size / nullif(size - 1, 0)) FILTER (target = cluster) AS a,
            min(distance) FILTER (target <> cluster) AS b
        FROM reach GROUP BY ALL)
    SELECT *, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
        ELSE (b - a) / greatest(a, b) END AS score
    FROM terms
    """


def recode_sql(records: str) -> str:
    """Build SQL that replaces raw codes in the ``records`` table with catalog labels."""
    return f"SELECT * REPLACE ({render_per_column(['sexo', *FLAGS], AS_LABEL)}) FROM {records}"


def nearest_mode_sql(
    records: str, key: str, preset_filter: str = "n_clusters = 6"
) -> str:
    """Build SQL that assigns recoded ``records`` to their nearest mode in each selected preset."""
    return f"""
    SELECT labels.*, n_clusters, cluster_no AS cluster,
        {render_per_column(CATEGORIES, "(labels.# <> modes.#)::INT", " + ")} AS mismatches
    FROM ({recode_sql(records)}) labels JOIN preset_modes modes ON {preset_filter}
    QUALIFY row_number() OVER (PARTITION BY {key}, n_clusters ORDER BY mismatches, cluster_no) = 1
    """


def prevalence(records: str, group_by: str, flags: list[str]) -> str:
    """Build SQL for the counts and prevalence of binarized flags per group."""
    return f"""
    SELECT {group_by}, variable AS flag, count(*) AS n, count(value) AS n_known,
        count(*) FILTER (value = 1) AS n_yes, avg(value) AS prevalence
    FROM ({unpivot_sql(records, ", ".join(flags))}) GROUP BY ALL
    """


DISTINCT_UPDATES = "(SELECT DISTINCT * FROM case_updates)"
MERGED_RECORDS = """(
    WITH winners AS (
        SELECT * EXCLUDE (updated_at, received_at) FROM case_updates
        WHERE id_registro IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id_registro ORDER BY updated_at DESC, update_id DESC) = 1)
    FROM winners
    UNION ALL BY NAME
    FROM case_records ANTI JOIN winners USING (id_registro)
)"""

RECODED_RECORDS = recode_sql("case_records")
CLEAN_CASES = clean_cases_sql("case_records")
DECEASED_CASES = f"SELECT * FROM ({CLEAN_CASES}) WHERE fecha_def IS NOT NULL"
SCALED_CASES = scaled(CLEAN_CASES, CLEAN_CASES)
SCALED_UPDATES = scaled(clean_cases_sql(DISTINCT_UPDATES), CLEAN_CASES)
CASES_BY_CENTRE = nearest_centre_sql(SCALED_CASES, "id_registro")
RECORDS_BY_MODE = nearest_mode_sql("case_records", "id_registro")
