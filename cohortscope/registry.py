"""Column names, formats and validation bounds for the case registry."""

from cohortscope.operators.scaling import Feature

CASE_ID = "id_registro"
STATE = "entidad_res"
MUNICIPALITY = "municipio_res"
SECTOR = "sector"
SEX = "sexo"
AGE = "edad"
ONSET = "fecha_sintomas"
ADMISSION = "fecha_ingreso"
DEATH = "fecha_def"
DATES = (ONSET, ADMISSION, DEATH)

# Yes/no flag columns: pre-existing conditions and severity indicators.
COMORBIDITY_FLAGS = (
    "diabetes",
    "epoc",
    "asma",
    "inmusupr",
    "hipertension",
    "cardiovascular",
    "obesidad",
    "renal_cronica",
    "tabaquismo",
)
SEVERITY_FLAGS = ("neumonia", "intubado", "uci")
FLAGS = COMORBIDITY_FLAGS + SEVERITY_FLAGS

# Raw input columns for each segmentation type. Delimited files use upper-case header names.
NUMERIC_INPUTS = (AGE, *DATES, *FLAGS)
CONDITIONS = ("diabetes", "hipertension", "obesidad")
CATEGORIES = (SEX, *CONDITIONS)
CODED_COLUMNS = (SEX, *FLAGS)

# Accepted date formats, and plausible ranges for ages and day intervals.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")
AGE_BOUNDS = (0, 120)
INTERVAL_BOUNDS = (-30, 400)

# Derived columns: days from a start date to an end date, and sums of flags.
ADMISSION_DELAY = "t_ingreso_desde_sintomas"
INTERVALS = {
    ADMISSION_DELAY: (ONSET, ADMISSION),
    "t_def_desde_ingreso": (ADMISSION, DEATH),
    "t_def_desde_sintomas": (ONSET, DEATH),
}
SCORES = {"score_comorbilidades": COMORBIDITY_FLAGS, "score_gravedad": SEVERITY_FLAGS}

# Features used for numeric segmentation.
FEATURES = (
    Feature(AGE, "z_edad"),
    Feature(ADMISSION_DELAY, "z_ingreso", *INTERVAL_BOUNDS),
    Feature("score_comorbilidades", "z_comorb"),
    Feature("score_gravedad", "z_gravedad"),
)
FEATURE_COLUMNS = tuple(feature.column for feature in FEATURES)
SCALED_COLUMNS = tuple(feature.scaled for feature in FEATURES)

# Segment profile measures: maps each output column to the cleaned column it averages.
PROFILE_MEANS = {
    "edad_mean": AGE,
    "t_ingreso_mean": ADMISSION_DELAY,
    "t_def_ing_mean": "t_def_desde_ingreso",
    "t_def_sint_mean": "t_def_desde_sintomas",
    "comorb_mean": "score_comorbilidades",
    "gravedad_mean": "score_gravedad",
}
MEASURES = tuple(PROFILE_MEANS.values())

# Cohort modes for numeric segmentation, and the column each requires to be non-null.
ALL_CASES = "A1"
DECEASED = "A2"
COHORT_FILTER_COLUMNS = {ALL_CASES: None, DECEASED: DEATH}

# Update feed columns: message ID, event time of the edit and first arrival time.
UPDATE_ID = "update_id"
UPDATED_AT = "updated_at"
RECEIVED_AT = "received_at"
UPDATE_ORDER = (UPDATED_AT, UPDATE_ID)
