"""DuckDB SQL for the queries in ``cleaning``."""

from cohortscope.queries.inputs_sql import (
    AS_DATE,
    AS_NUMBER,
    AS_PLAUSIBLE_INTERVAL,
    CATEGORIES,
    CLEAN_CASES,
    FEATURES,
    FLAGS,
    INTERVALS,
    MERGED_RECORDS,
    RECODED_RECORDS,
    render_per_column,
    unpivot_sql,
    parse_cases_sql,
)

_PARSED_RECORDS = parse_cases_sql("case_records")

VALIDATED_CASES = f"""
    SELECT id_registro, edad, fecha_sintomas, fecha_ingreso, fecha_def, {INTERVALS},
        score_comorbilidades, score_gravedad
    FROM ({CLEAN_CASES})
"""

REJECTED_CASES = f"""
    SELECT id_registro, bad_age, bad_date_order, raw.edad, raw.fecha_sintomas, raw.fecha_ingreso
    FROM ({_PARSED_RECORDS}) JOIN case_records raw USING (id_registro)
    WHERE bad_age OR bad_date_order
"""

FUNNEL_BY_STATE = f"""
    SELECT entidad_res, count(*) AS n_raw, count(*) FILTER (bad_age) AS n_bad_age,
        count(*) FILTER (bad_date_order AND NOT bad_age) AS n_bad_date_order,
        count(*) FILTER (passes) AS n_clean,
        count(fecha_def) FILTER (passes) AS n_deceased,
        count(*) FILTER (passes AND
            (edad IS NULL OR {render_per_column("t_ingreso_desde_sintomas", AS_PLAUSIBLE_INTERVAL)} IS NULL)) AS n_to_fill
    FROM (SELECT *, NOT bad_age AND NOT bad_date_order AS passes FROM ({_PARSED_RECORDS}))
    GROUP BY ALL
"""

DATE_PARSE_AUDIT = f"""
    SELECT field, raw_text,
        CASE WHEN parsed IS NULL THEN NULL WHEN raw_text LIKE '%/%' THEN 'M/d/yyyy'
            ELSE 'yyyy-MM-dd' END AS date_format,
        parsed, count(*) AS n
    FROM (
        SELECT variable AS field, value AS raw_text, {render_per_column("value", AS_DATE)} AS parsed
        FROM ({unpivot_sql("FROM case_records", "fecha_sintomas, fecha_ingreso, fecha_def", "TEXT")}))
    GROUP BY ALL
"""

AGE_PARSE_AUDIT = f"""
    SELECT raw_text, edad,
        CASE WHEN raw_text IS NULL THEN 'missing' WHEN edad IS NULL THEN 'unreadable'
            WHEN edad BETWEEN 0 AND 120 THEN 'ok' ELSE 'implausible' END AS verdict,
        count(*) AS n
    FROM (SELECT edad AS raw_text, {render_per_column("edad", AS_NUMBER)} AS edad FROM case_records)
    GROUP BY ALL
"""

BINARY_FLAGS = f"""
    SELECT id_registro, {render_per_column(FLAGS, "#")}, score_comorbilidades, score_gravedad FROM ({_PARSED_RECORDS})
"""

NORMALIZED_LABELS = f"SELECT id_registro, sexo, {render_per_column(FLAGS, '#')} FROM ({RECODED_RECORDS})"

CATEGORY_LEVELS = f"""
    SELECT variable, value AS level, count(*) AS n, n / sum(n) OVER (PARTITION BY variable) AS share
    FROM ({unpivot_sql("FROM case_records", CATEGORIES, "TEXT")})
    WHERE value IS NOT NULL GROUP BY variable, value
"""

PLAUSIBLE_INTERVALS = f"""
    FROM (
        SELECT id_registro, {render_per_column(INTERVALS, f"{AS_PLAUSIBLE_INTERVAL} AS #")},
            {render_per_column(INTERVALS, "coalesce(cases.# < -30 OR cases.# > 400, false)::INT", " + ")}
                AS n_blanked
        FROM ({CLEAN_CASES}) cases)
    WHERE coalesce({INTERVALS}) IS NOT NULL
"""

REPORTED_DEATHS = f"""
    SELECT id_registro, {FEATURES} FROM ({CLEAN_CASES})
    WHERE id_registro IN (
        SELECT id_registro FROM case_updates WHERE {render_per_column("fecha_def", AS_DATE)} IS NOT NULL)
"""

ROW_NUMBERS = f"""
    SELECT id_registro, row_number() OVER (ORDER BY id_registro) AS rid FROM ({CLEAN_CASES})
"""

MERGED_REGISTRY = f"""
    SELECT id_registro, update_id, * EXCLUDE (id_registro, update_id) FROM {MERGED_RECORDS}
"""
