"""DuckDB SQL for the dense vector queries."""

from reelkin.queries.labels_sql import silhouettes

VECTOR_CTES = """
WITH finite AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) > 0 AND len([1 FOR x IN embedding IF isfinite(x)]) = len(embedding)),
usable AS (
    SELECT *, [IF(length = 0, 0, x / length) FOR x IN vector] AS unit
    FROM (SELECT *, sqrt(list_dot_product(vector, vector)) AS length FROM finite)
    WHERE len(vector) = (SELECT len(vector) AS n FROM finite GROUP BY n ORDER BY count(*) DESC, n LIMIT 1))
"""

DENSE_NEIGHBORS = f"""{VECTOR_CTES}
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 9) DESC, neighbor_id)::INT AS rank,
       neighbor_id, score AS cosine_similarity
FROM (SELECT a.vec_id, b.vec_id AS neighbor_id, list_dot_product(a.unit, b.unit) AS score
      FROM usable AS a JOIN usable AS b ON a.vec_id <> b.vec_id)
QUALIFY rank <= 10
"""

DENSE_METRIC_NEIGHBORS = f"""{VECTOR_CTES},
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id, [abs(pair[1] - pair[2]) FOR pair IN list_zip(a.vector, b.vector)] AS gaps
    FROM usable AS a JOIN usable AS b ON a.vec_id <> b.vec_id)
SELECT metric, vec_id,
       row_number() OVER (PARTITION BY metric, vec_id ORDER BY round(distance, 9), neighbor_id)::INT AS rank,
       neighbor_id, -distance AS score
FROM (SELECT vec_id, neighbor_id, unnest(['euclidean', 'manhattan', 'chebyshev']) AS metric,
             unnest([sqrt(list_dot_product(gaps, gaps)), list_sum(gaps), list_max(gaps)]) AS distance FROM pairs)
QUALIFY rank <= 10
"""

DENSE_SILHOUETTE = f"""{VECTOR_CTES},
points AS (SELECT vec_id AS id, label AS cluster, unit FROM usable WHERE label IS NOT NULL),
scores AS ({silhouettes("points", "list_distance(x.unit, y.unit)")})
SELECT cluster AS label, count(*) AS n_rows, avg(silhouette) AS silhouette,
       (SELECT avg(silhouette) FROM scores) AS overall_silhouette
FROM scores GROUP BY cluster
"""

DENSE_CLUSTER_PROFILES = f"""{VECTOR_CTES}
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY round(avg(value), 9) DESC, feature)::INT AS rank,
       feature, avg(value) AS mean
FROM (SELECT label::INT AS cluster, (generate_subscripts(vector, 1) - 1)::INT AS feature, unnest(vector) AS value
      FROM usable WHERE label IS NOT NULL)
GROUP BY cluster, feature QUALIFY rank <= 12
"""
