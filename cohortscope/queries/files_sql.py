"""DuckDB SQL for the queries in ``files``, reading ``extract_lines`` instead of the files."""

from cohortscope.queries.inputs_sql import (
    AS_DATE,
    FEATURES,
    FLAGS,
    clean_cases_sql,
    render_per_column,
    unpivot_sql,
    nullify_outliers_sql,
)

_EXPECTED_COLUMNS = ["edad", "fecha_sintomas", "fecha_ingreso", "fecha_def", *FLAGS]
_LOADED_COLUMNS = ["id_registro", "sexo", *_EXPECTED_COLUMNS]
_EXPECTED_HEADERS = f"[{render_per_column(_EXPECTED_COLUMNS, "upper('#')")}]"

_DIALECTS = """
    WITH first_lines AS (
        SELECT file_id, min(line_no) AS header_no, arg_min(line_text, line_no) AS line
        FROM extract_lines GROUP BY ALL),
    candidates AS (
        SELECT *, starts_with(line, chr(65279)) AS has_bom,
            unnest([1, 2, 3, 4]) AS preference,
            unnest(['comma', 'semicolon', 'pipe', 'tab']) AS delimiter,
            unnest([',', ';', '|', chr(9)]) AS mark
        FROM first_lines),
    splits AS (
        SELECT *, regexp_extract_all(mark || line[1 + has_bom::INT:],
            '[' || mark || ']((?:"[^"]*(?:"|$)|[^"' || mark || '])*)', 1) AS parts
        FROM candidates)
    SELECT file_id, header_no, has_bom, delimiter, mark, len(parts)::INT AS n_fields,
        [regexp_replace(trim(part, ' ' || chr(9)), '^"|"$', '', 'g') FOR part IN parts] AS names
    FROM splits
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY len(parts) DESC, preference) = 1
"""

_USABLE_FILES = (
    f"SELECT * FROM ({_DIALECTS}) WHERE list_has_any(names, {_EXPECTED_HEADERS})"
)


def _file_records_sql(files: str) -> str:
    return f"""
    SELECT file_id, names, [
        nullif(CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
        FOR part IN regexp_extract_all(mark || line_text,
            '[' || mark || ']("(?:[^"]|"")*"|[^' || mark || ']*)', 1)] AS fields
    FROM extract_lines JOIN ({files}) USING (file_id)
    WHERE line_no > header_no AND trim(line_text, ' ' || chr(9)) <> ''
    """


def records_with_columns_sql(columns: str) -> str:
    """Build SQL that selects ``columns`` from every file containing all of them."""
    files = f"FROM ({_DIALECTS}) WHERE list_has_all(names, [{render_per_column(columns, "upper('#')")}])"
    select_list = render_per_column(
        columns, "fields[list_position(names, upper('#'))] AS #"
    )
    return f"SELECT {select_list} FROM ({_file_records_sql(files)})"


FILE_DIALECTS = f"SELECT file_id, delimiter, n_fields, has_bom FROM ({_DIALECTS})"

HEADER_NAMES = f"""
    SELECT file_id, unnest(range(n_fields))::INT AS pos, unnest(names) AS name FROM ({_DIALECTS})
"""

COLUMN_PRESENCE = f"""
    SELECT file_id, wanted, list_contains(names, wanted) AS present,
        (list_position(names, wanted) - 1)::INT AS pos,
        bool_or(present) OVER (PARTITION BY file_id) AS file_usable
    FROM (SELECT *, unnest({_EXPECTED_HEADERS}) AS wanted FROM ({_DIALECTS}))
"""

FILE_RECORDS = f"""
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(id_registro, '[0-9]{{1,18}}') THEN id_registro END::BIGINT
            AS id_registro)
    FROM (
        SELECT file_id, {render_per_column(_LOADED_COLUMNS, "fields[list_position(names, upper('#'))] AS #")}
        FROM ({_file_records_sql(_USABLE_FILES)}))
"""

INFERRED_TYPES = f"""
    WITH cells AS (
        SELECT file_id, unnest(range(len(fields))) AS pos, unnest(fields) AS value
        FROM ({_file_records_sql(_DIALECTS)})),
    kinds AS (
        SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AS whole FROM cells
        WHERE value IS NOT NULL)
    SELECT file_id, pos, name, CASE
            WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(whole AND try_cast(value AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value,
                '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            WHEN bool_and(value NOT LIKE '%/%' AND {render_per_column("value", AS_DATE)} IS NOT NULL) THEN 'date'
            ELSE 'string' END AS data_type,
        count(value) AS n_values
    FROM ({HEADER_NAMES}) LEFT JOIN kinds USING (file_id, pos)
    WHERE file_id IN (SELECT file_id FROM ({_DIALECTS}) WHERE delimiter = 'comma')
    GROUP BY file_id, pos, name
"""

INGEST_REPORT = f"""
    WITH files AS (
        SELECT file_id, IF(file_usable, 'loaded', 'rejected') AS status,
            (count(*) FILTER (NOT present))::INT AS n_missing
        FROM ({COLUMN_PRESENCE}) GROUP BY ALL)
    SELECT files.*, count(records.file_id) AS n_rows, count(edad) AS n_with_edad
    FROM files LEFT JOIN ({FILE_RECORDS}) records ON files.file_id = records.file_id
    GROUP BY ALL
"""

USABLE_FEATURES = f"""
    WITH counts AS (
        SELECT file_id, variable AS feature, count(value) AS n
        FROM ({unpivot_sql(nullify_outliers_sql(clean_cases_sql(f"({FILE_RECORDS})")), FEATURES)}) GROUP BY ALL),
    files AS (
        SELECT file_id, list_has_any(names, [{render_per_column(FLAGS, "upper('#')")}]) AS has_flags,
            unnest([{render_per_column(FEATURES, "'#'")}]) AS feature
        FROM ({_USABLE_FILES}))
    SELECT file_id, feature,
        IF(feature LIKE 'score%' AND NOT has_flags, 0, coalesce(n, 0)) AS n_values,
        n_values > 0 AS kept, sum(kept::INT) OVER (PARTITION BY file_id) >= 2 AS can_cluster
    FROM files LEFT JOIN counts USING (file_id, feature)
"""
