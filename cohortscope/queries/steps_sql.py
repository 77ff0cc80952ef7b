"""DuckDB SQL for the queries in ``steps``."""

from cohortscope.queries.inputs_sql import (
    CASES_BY_CENTRE,
    CATEGORIES,
    CLEAN_CASES,
    DECEASED_CASES,
    FEATURES,
    INTERVALS,
    MEASURES,
    SCALED_COLUMNS,
    SCALED_CASES,
    SEVERITY_FLAGS,
    render_per_column,
    prevalence,
    parse_cases_sql,
)

_PARSED_RECORDS = parse_cases_sql("case_records")

CLEAN_COUNT = f"SELECT count(*) AS n_rows FROM ({CLEAN_CASES})"

FIRST_RECORDS = "SELECT * FROM case_records ORDER BY id_registro LIMIT 5"

RAW_CATEGORIES = f"SELECT id_registro, {CATEGORIES} FROM case_records"

PARSED_DATES = f"SELECT id_registro, fecha_sintomas, fecha_ingreso, fecha_def FROM ({_PARSED_RECORDS})"

DAY_INTERVALS = f"SELECT id_registro, {INTERVALS} FROM ({_PARSED_RECORDS})"

ORDERED_DATES = f"""
    SELECT id_registro, fecha_sintomas, fecha_ingreso FROM ({_PARSED_RECORDS}) WHERE NOT bad_date_order
"""

PARSED_AGES = f"SELECT id_registro, edad FROM ({_PARSED_RECORDS})"

PLAUSIBLE_AGES = f"SELECT id_registro, edad FROM ({_PARSED_RECORDS}) WHERE NOT bad_age"

FLAG_SCORES = (
    f"SELECT id_registro, score_comorbilidades, score_gravedad FROM ({_PARSED_RECORDS})"
)

FEATURES_AS_DOUBLES = f"SELECT id_registro, {render_per_column(FEATURES, '#::DOUBLE AS #')} FROM ({CLEAN_CASES})"

DECEASED_COHORT = f"SELECT id_registro, {MEASURES} FROM ({DECEASED_CASES})"

MEASURED_CASES = f"""
    SELECT id_registro, edad, t_ingreso_desde_sintomas FROM ({CLEAN_CASES})
    WHERE edad IS NOT NULL OR t_ingreso_desde_sintomas IS NOT NULL
"""

FEATURE_VECTORS = (
    f"SELECT id_registro, [{SCALED_COLUMNS}] AS features FROM ({SCALED_CASES})"
)

LEADING_FEATURES = f"SELECT id_registro, z_edad, z_ingreso FROM ({SCALED_CASES})"

SEGMENTS_WITH_ATTRIBUTES = f"""
    SELECT id_registro, cluster, entidad_res, sector, tipo_paciente FROM ({CASES_BY_CENTRE})
"""

SEVERITY_BY_SECTOR = prevalence(_PARSED_RECORDS, "sector", SEVERITY_FLAGS)
