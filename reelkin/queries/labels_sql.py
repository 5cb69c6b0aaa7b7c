"""DuckDB SQL for the queries on editor-assigned cluster labels."""

from reelkin.queries.inputs_sql import (
    CENTRE_DISTANCE_EXPR,
    SHARED_CTES,
    encode_bitstrings_sql,
    encode_features_sql,
    nearest_centres_sql,
)


def _feature_means_sql(table: str, feature_space: str) -> str:
    return f"""
    SELECT cluster, feature, count(*) FILTER (feature IN features) AS n_titles, n_titles / count(*) AS mean
    FROM {table} JOIN labelled USING (title_id), {feature_space} GROUP BY cluster, feature"""


def _profiles_sql(table: str, feature_space: str) -> str:
    return f"""
    SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY mean DESC, feature)::INT AS rank, feature, mean
    FROM ({_feature_means_sql(table, feature_space)}) QUALIFY rank <= 12"""


def silhouettes(points_table: str, distance_expr: str) -> str:
    """Build SQL returning ``id, cluster, silhouette`` per point, given a distance expression over ``x`` and ``y``."""
    return f"""
    SELECT id, cluster,
           CASE WHEN count(DISTINCT cluster) OVER () BETWEEN 2 AND count(*) OVER () - 1
                THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS silhouette
    FROM (SELECT id, cluster, min(mean) FILTER (other = cluster) AS a, min(mean) FILTER (other <> cluster) AS b
          FROM (SELECT x.id, x.cluster, y.cluster AS other, avg({distance_expr}) FILTER (x.id <> y.id) AS mean
                FROM {points_table} AS x, {points_table} AS y GROUP BY ALL)
          GROUP BY ALL)"""


ALIGN_LABELS = f"""{SHARED_CTES}
SELECT title_id,
       CASE WHEN count(platform) = 0 THEN 'extra' WHEN count(cluster) = 0 THEN 'missing' ELSE 'matched' END AS status,
       min(cluster) AS cluster, count(title_labels.title_id) AS n_rows, count(DISTINCT cluster) AS n_clusters
FROM catalog FULL JOIN title_labels USING (title_id) GROUP BY title_id
"""

ATTACH_LABELS = (
    f"{SHARED_CTES} SELECT * FROM catalog LEFT JOIN labelled USING (title_id)"
)

CLUSTER_SIZES = f"""{SHARED_CTES}
SELECT cluster, row_number() OVER (ORDER BY size DESC, cluster)::INT AS rank, size AS n_titles,
       size / sum(size) OVER () AS share
FROM sizes
"""

CLUSTER_FEATURE_MEANS = SHARED_CTES + _feature_means_sql("core", "core_space")

CLUSTER_PROFILES = SHARED_CTES + _profiles_sql("core", "core_space")

CLUSTER_CAST_PROFILES = SHARED_CTES + _profiles_sql("cast_flags", "cast_space")

CLUSTER_EXAMPLES = f"""{SHARED_CTES}
SELECT title_id, title, platform, type, release_year, cluster FROM catalog JOIN labelled USING (title_id)
QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY title_id) <= 10
"""

CLUSTER_DISTINCTIVE_FEATURES = f"""{SHARED_CTES},
cells AS (
    SELECT cluster, size, feature, count(*) AS n, sum(n) OVER (PARTITION BY feature) AS overall,
           (SELECT count(*) FROM labelled) AS total
    FROM weights JOIN labelled USING (title_id) JOIN sizes USING (cluster) GROUP BY cluster, size, feature)
SELECT cluster,
       row_number() OVER (PARTITION BY cluster ORDER BY n * total - overall * size DESC, feature)::INT AS rank,
       feature, n / size AS mean, overall / total AS overall_mean, mean / overall_mean AS lift
FROM cells QUALIFY rank <= 12
"""

CLUSTER_PLATFORM_MIX = f"""{SHARED_CTES}
SELECT cluster, platform, count(*) AS n_titles,
       n_titles / sum(n_titles) OVER (PARTITION BY cluster) AS share_of_cluster,
       n_titles / sum(n_titles) OVER (PARTITION BY platform) AS share_of_platform,
       share_of_cluster * sum(n_titles) OVER () / sum(n_titles) OVER (PARTITION BY platform) AS lift
FROM catalog JOIN labelled USING (title_id) GROUP BY cluster, platform
"""

_CENTRE_DISTANCE_CTES = f"""{SHARED_CTES},
measured AS (
    SELECT title_id, cluster, {CENTRE_DISTANCE_EXPR} AS distance
    FROM core JOIN labelled USING (title_id) JOIN centres USING (cluster))
"""

CLUSTER_EXTREMES = f"""{_CENTRE_DISTANCE_CTES}
SELECT cluster, side,
       row_number() OVER (PARTITION BY cluster, side ORDER BY direction * round(distance, 9), title_id)::INT AS rank,
       title_id, title, distance
FROM measured JOIN catalog USING (title_id), (VALUES ('nearest', 1), ('farthest', -1)) AS sides(side, direction)
QUALIFY rank <= 10
"""

CLUSTER_SEPARATION = f"""{_CENTRE_DISTANCE_CTES}
SELECT * FROM (SELECT cluster, count(*) AS n_titles, sum(distance ^ 2) AS inertia FROM measured GROUP BY cluster)
LEFT JOIN (SELECT DISTINCT ON (a.cluster) a.cluster, b.cluster AS nearest_cluster,
                  list_distance(a.centre, b.centre) AS center_distance
           FROM centres AS a JOIN centres AS b ON a.cluster <> b.cluster
           ORDER BY round(center_distance, 9), b.cluster) USING (cluster)
"""

ASSIGN_NEAREST_CLUSTER = f"""{SHARED_CTES}
SELECT title_id, cluster, distance
FROM ({nearest_centres_sql("(FROM core ANTI JOIN labelled USING (title_id))", "title_id")})
"""

_UNIT_DISTANCE_EXPR = """sqrt(sign(x.n) + sign(y.n) - 2 * bit_count(x.bits & y.bits) / sqrt(greatest(x.n * y.n, 1)))"""

SILHOUETTE_BY_TITLE = f"""{SHARED_CTES},
points AS (
    SELECT title_id AS id, cluster, n, bits FROM ({encode_bitstrings_sql("core", "core_space")}) JOIN labelled USING (title_id))
SELECT id AS title_id, cluster, silhouette FROM ({silhouettes("points", _UNIT_DISTANCE_EXPR)})
"""

REFRESH_CLUSTERS = f"""{SHARED_CTES},
reencoded AS ({encode_features_sql("upserted")}),
relabelled AS (
    SELECT title_id, nearest.features, labelled.cluster AS old_cluster,
           labelled.cluster IS NULL OR core.features <> nearest.features AS assigned,
           IF(assigned, nearest.cluster, labelled.cluster) AS cluster
    FROM ({nearest_centres_sql("reencoded", "title_id")}) AS nearest
    LEFT JOIN core USING (title_id) LEFT JOIN labelled USING (title_id)),
shares AS (SELECT cluster, feature, count_if(feature IN features) AS n FROM relabelled, core_space GROUP BY ALL)
SELECT title_id, old_cluster, cluster, assigned, profile
FROM relabelled LEFT JOIN (
    SELECT cluster, list(feature ORDER BY n DESC, feature)[:12] AS profile FROM shares GROUP BY cluster) USING (cluster)
"""
