"""DuckDB SQL for the queries in ``embeddings`` that do not fit a model."""

_CELLS = """
    SELECT vec_id, label, unnest(range(64))::INT AS dim, unnest(embedding)::DOUBLE AS value
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
"""

DIMENSION_CORRELATIONS = f"""
    WITH cells AS ({_CELLS})
    SELECT a.dim AS dim_a, b.dim AS dim_b,
        nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
    FROM cells a JOIN cells b USING (vec_id) WHERE a.dim < b.dim GROUP BY ALL
"""

LABEL_SILHOUETTES = f"""
    WITH cells AS (FROM ({_CELLS}) WHERE label IS NOT NULL),
    shapes AS (
        SELECT label AS target, dim, count(*) AS size,
            avg(value) AS mean, var_pop(value) AS variance
        FROM cells GROUP BY ALL),
    reach AS (
        SELECT vec_id, label, target, size, sum(pow(value - mean, 2) + variance) AS distance
        FROM cells JOIN shapes USING (dim) GROUP BY ALL),
    terms AS (
        SELECT vec_id, label,
            min(distance * size / nullif(size - 1, 0)) FILTER (target = label) AS a,
            min(distance) FILTER (target <> label) AS b,
            CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                ELSE (b - a) / greatest(a, b) END AS score
        FROM reach GROUP BY vec_id, label)
    SELECT label, count(*) AS n, avg(score) AS silhouette,
        sum(sum(score)) OVER () / sum(count(*)) OVER () AS overall
    FROM terms GROUP BY label
"""
