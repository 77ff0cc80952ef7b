"""DuckDB SQL for the queries in ``jobs`` that do not fit a model."""

from itertools import combinations

from cohortscope.queries.categorical_segments_sql import contingency_table_sql
from cohortscope.queries.files_sql import records_with_columns_sql
from cohortscope.queries.inputs_sql import (
    AS_FLAG,
    AS_LABEL,
    CATEGORIES,
    render_per_column,
    prevalence,
)

_CONDITIONS = ["diabetes", "hipertension", "obesidad"]
_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS variable_a, '{b}' AS variable_b, {a} AS a, {b} AS b FROM labels"
    for a, b in combinations(sorted(CATEGORIES.split(", ")), 2)
)

FILE_ASSOCIATIONS = f"""
    WITH records AS MATERIALIZED ({records_with_columns_sql(CATEGORIES)}),
    labels AS (SELECT {render_per_column(CATEGORIES, AS_LABEL)} FROM records),
    answers AS (
        SELECT {render_per_column("sexo", AS_LABEL)}, {render_per_column(_CONDITIONS, f"{AS_FLAG} AS #")} FROM records)
    SELECT 'cramers_v' AS report, variable_a AS item_a, variable_b AS item_b, max(total) AS n,
        max(cramers_v) AS value
    FROM ({contingency_table_sql(_PAIRS)}) GROUP BY ALL
    UNION ALL
    SELECT 'prevalence', sexo, flag, n_known, prevalence
    FROM ({prevalence("FROM answers", "sexo", _CONDITIONS)})
"""
