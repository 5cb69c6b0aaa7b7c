"""DuckDB SQL for the similarity queries, using brute-force search."""

from reelkin.queries.inputs_sql import (
    SHARED_CTES,
    encode_bitstrings_sql,
    encode_features_sql,
)

_SEARCH_CTES = f"""{SHARED_CTES},
titles AS ({encode_bitstrings_sql("core", "core_space")}),
requests AS (SELECT DISTINCT * FROM search_requests),
details AS (SELECT title_id AS neighbor_title_id, title, platform, type, release_year FROM catalog)
"""

_COSINE_EXPR = "sqrt(bit_count(x.bits & y.bits) ^ 2 / greatest(x.n * y.n, 1))"
_IS_REQUESTED_EXPR = "x.title_id IN (SELECT title_id FROM requests)"


def _top_ten_neighbors_sql(
    query_table: str, candidate_table: str, condition: str = "true"
) -> str:
    return f"""
    SELECT title_id, generate_subscripts(best, 1)::INT AS rank, unnest(best).id AS neighbor_title_id,
           -unnest(best).cost AS cosine_similarity
    FROM (SELECT x.title_id, min({{'cost': -{_COSINE_EXPR}, 'id': y.title_id}}, 10) AS best
          FROM {query_table} AS x, {candidate_table} AS y WHERE x.title_id <> y.title_id AND {condition} GROUP BY x.title_id)"""


def _neighbors_with_shared_features_sql(table: str, feature_space: str) -> str:
    return f"""
    WITH encoded AS ({encode_bitstrings_sql(table, feature_space)})
    SELECT found.*, list_sort(list_intersect(a.features, b.features)) AS shared_features
    FROM ({_top_ten_neighbors_sql("encoded", "encoded", _IS_REQUESTED_EXPR)}) AS found
    JOIN {table} AS a ON a.title_id = found.title_id JOIN {table} AS b ON b.title_id = neighbor_title_id"""


SIMILAR_TITLES = f"""{_SEARCH_CTES}
SELECT * EXCLUDE (title_id) FROM ({_top_ten_neighbors_sql("(FROM titles ORDER BY title_id LIMIT 1)", "titles")})
JOIN details USING (neighbor_title_id)
"""

LOOKUP_FEATURES = f"""{_SEARCH_CTES}
SELECT request_id, title_id, features IS NOT NULL AS found, features FROM requests LEFT JOIN core USING (title_id)
"""

SIMILAR_TITLES_BATCH = f"""{_SEARCH_CTES}
SELECT * FROM (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {_COSINE_EXPR} DESC, y.title_id)::INT AS rank,
           y.title_id AS neighbor_title_id, {_COSINE_EXPR} AS cosine_similarity
    FROM requests JOIN titles AS x USING (title_id), titles AS y
    WHERE coalesce(metric, 'cosine') = 'cosine' AND (include_self OR x.title_id <> y.title_id)
    QUALIFY rank <= coalesce(k, 10))
JOIN details USING (neighbor_title_id)
"""

SIMILAR_BY_METRIC = f"""{_SEARCH_CTES},
counted AS (
    SELECT request_id, k, metric, y.title_id AS neighbor_title_id, x.n AS a, y.n AS b, bit_count(x.bits & y.bits) AS i,
           a + b - 2 * i AS unshared, (SELECT count(*) FROM core_space) AS d
    FROM requests JOIN titles AS x USING (title_id), titles AS y
    WHERE metric <> 'cosine' AND (include_self OR x.title_id <> y.title_id)),
measured AS (
    SELECT *, CASE WHEN metric IN ('euclidean', 'l2', 'minkowski') THEN sqrt(unshared)
                   WHEN metric IN ('manhattan', 'l1', 'cityblock', 'sqeuclidean', 'canberra') THEN unshared
                   WHEN metric = 'chebyshev' THEN least(unshared, 1)
                   WHEN metric = 'hamming' THEN unshared / d
                   WHEN metric = 'jaccard' THEN unshared / greatest(i + unshared, 1)
                   WHEN metric IN ('dice', 'braycurtis') THEN unshared / greatest(a + b, 1)
                   WHEN metric = 'correlation' THEN 1 - (d * i - a * b) / nullif(sqrt(a * (d - a) * b * (d - b)), 0)
              END AS distance
    FROM counted)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(distance, 12), neighbor_title_id)::INT AS rank,
       metric, neighbor_title_id, -distance AS score
FROM measured WHERE distance IS NOT NULL QUALIFY rank <= coalesce(k, 10)
"""

ALL_TITLE_NEIGHBORS = _SEARCH_CTES + _top_ten_neighbors_sql("titles", "titles")

SIMILAR_BY_CAST = f"""{_SEARCH_CTES}
SELECT * EXCLUDE (shared_features), [name[7:] FOR name IN shared_features IF name LIKE 'Actor:%'] AS shared_actors
FROM ({_neighbors_with_shared_features_sql("cast_flags", "cast_space")})
"""

SIMILAR_BY_CORE_AND_CAST = f"""{_SEARCH_CTES},
combined AS (
    SELECT title_id, list_distinct(core.features || cast_flags.features) AS features
    FROM core JOIN cast_flags USING (title_id))
SELECT * FROM ({_neighbors_with_shared_features_sql("combined", "(FROM core_space UNION FROM cast_space)")})
"""

SIMILAR_ON_OTHER_PLATFORMS = f"""{_SEARCH_CTES},
owned AS (SELECT titles.*, platform FROM titles JOIN catalog USING (title_id))
SELECT * FROM ({_top_ten_neighbors_sql("owned", "owned", f"x.platform <> y.platform AND {_IS_REQUESTED_EXPR}")})
JOIN details USING (neighbor_title_id)
"""

SIMILAR_FOR_NEW_TITLES = f"""{_SEARCH_CTES},
arrived AS ({encode_bitstrings_sql(f"({encode_features_sql('new_titles')})", "core_space")})
{_top_ten_neighbors_sql("arrived", "titles")}
"""

_NEAR_DUPLICATE_CTES = f"""{_SEARCH_CTES},
sets AS (SELECT min(title_id) AS name, bits, n, count(*) AS weight FROM titles WHERE n > 0 GROUP BY bits, n),
links AS (
    SELECT x.name AS group_a, y.name AS group_b, {_COSINE_EXPR} AS cosine_similarity, x.weight AS n_a, y.weight AS n_b
    FROM sets AS x, sets AS y WHERE 100 * bit_count(x.bits & y.bits) ^ 2 >= 81 * x.n * y.n)
"""

NEAR_DUPLICATE_PAIRS = (
    f"{_NEAR_DUPLICATE_CTES} SELECT * FROM links WHERE group_a < group_b"
)

SIMILARITY_FAMILIES = f"""{_NEAR_DUPLICATE_CTES},
reached(name, origin) AS (
    SELECT name, name FROM sets
    UNION SELECT group_b, origin FROM reached JOIN links ON group_a = name WHERE origin < group_b)
SELECT title_id, coalesce(origin, title_id) AS family_id, count(*) OVER (PARTITION BY family_id) AS family_size
FROM titles LEFT JOIN sets USING (bits)
LEFT JOIN (SELECT name, min(origin) AS origin FROM reached GROUP BY name) USING (name)
"""

NEIGHBOR_LABEL_AGREEMENT = f"""{_SEARCH_CTES},
known AS (SELECT title_id, cluster, platform FROM labelled JOIN catalog USING (title_id))
SELECT a.cluster, count(DISTINCT a.title_id) AS n_titles, count(b.cluster) AS n_pairs,
       avg((a.cluster = b.cluster)::INT) AS same_cluster_share,
       avg((a.platform = b.platform)::INT) AS same_platform_share,
       avg(cosine_similarity) FILTER (b.cluster IS NOT NULL) AS mean_similarity
FROM known AS a LEFT JOIN ({_top_ten_neighbors_sql("titles", "titles")}) USING (title_id)
LEFT JOIN known AS b ON b.title_id = neighbor_title_id GROUP BY a.cluster
"""

REFRESH_NEIGHBORS = f"""{_SEARCH_CTES},
refreshed AS ({encode_bitstrings_sql(f"({encode_features_sql('upserted')})", "core_space")})
SELECT now.*, saved.rank IS NULL AS is_new FROM ({_top_ten_neighbors_sql("refreshed", "refreshed")}) AS now
LEFT JOIN ({_top_ten_neighbors_sql("titles", "titles")}) AS saved USING (title_id, neighbor_title_id)
"""
