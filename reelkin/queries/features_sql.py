"""DuckDB SQL for the queries that fit vocabularies and encode titles."""

from reelkin.queries.inputs_sql import (
    SHARED_CTES,
    encode_features_sql,
    explode_entries_sql,
    rank_tokens_sql,
)

TOP_VOCABULARIES = f"{SHARED_CTES} SELECT * EXCLUDE (feature) FROM vocabulary"

VOCABULARY_COVERAGE = f"""{SHARED_CTES},
candidates(k) AS (VALUES (10), (25), (30), (100), (200), (1000)),
per_title AS (
    SELECT list_name, k, count(rank) AS listed, count(*) FILTER (rank <= k) AS known
    FROM lists CROSS JOIN candidates CROSS JOIN catalog
    LEFT JOIN (entries JOIN ranked USING (list_name, token)) USING (list_name, title_id)
    GROUP BY list_name, k, title_id)
SELECT list_name, k,
       (SELECT count(*) FROM ranked WHERE ranked.list_name = lists.list_name AND rank <= k)::INT AS n_tokens,
       sum(known) / nullif(sum(listed), 0) AS occurrence_share,
       count(*) FILTER (listed = 0) AS n_empty,
       count(*) FILTER (known = listed AND listed > 0) AS n_full,
       count(*) FILTER (known BETWEEN 1 AND listed - 1) AS n_partial,
       count(*) FILTER (known = 0 AND listed > 0) AS n_none
FROM lists CROSS JOIN candidates LEFT JOIN per_title USING (list_name, k) GROUP BY lists.list_name, k
"""

VOCABULARY_DRIFT = f"""{SHARED_CTES},
refitted AS ({rank_tokens_sql(f"({explode_entries_sql('upserted')})")})
SELECT list_name, token,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'stayed' END AS status,
       * EXCLUDE (list_name, token)
FROM (SELECT list_name, token,
             IF(a.rank <= size, a.rank, NULL) AS old_rank, IF(b.rank <= size, b.rank, NULL) AS new_rank,
             coalesce(a.occurrences, 0) AS old_occurrences, coalesce(b.occurrences, 0) AS new_occurrences
      FROM ranked AS a FULL JOIN refitted AS b USING (list_name, token) JOIN lists USING (list_name))
WHERE coalesce(old_rank, new_rank) IS NOT NULL
"""

CORE_FEATURES = f"{SHARED_CTES} SELECT * FROM core"

CAST_FEATURES = f"{SHARED_CTES} SELECT * FROM cast_flags"

BUILD_FEATURE_BUNDLES = SHARED_CTES + " UNION ALL ".join(
    f"""SELECT '{bundle}' AS bundle, feature, (row_number() OVER (ORDER BY feature) - 1)::INT AS position,
               rank AS vocabulary_rank, count(title_id) AS n_titles
        FROM {feature_space} LEFT JOIN vocabulary USING (feature)
        LEFT JOIN (SELECT title_id, unnest(features) AS feature FROM {table}) USING (feature)
        GROUP BY feature, rank"""
    for bundle, feature_space, table in (
        ("X_core", "core_space", "core"),
        ("X_cast", "cast_space", "cast_flags"),
    )
)

WIDE_FEATURE_MATRIX = f"""{SHARED_CTES}
SELECT title_id, string_agg((feature IN features)::INT::VARCHAR, '' ORDER BY feature) AS flags,
       count(*) FILTER (feature IN features)::INT AS n_active
FROM core, core_space GROUP BY title_id
"""

CONFIGURED_FEATURES = f"""{SHARED_CTES},
bundles AS (SELECT *, unnest(IF(build_cast, ['X_core', 'X_cast'], ['X_core'])) AS bundle FROM run_configs),
edges AS (
    SELECT config_id, bundle, 'Year' AS block, unnest(year_bins) AS low FROM bundles
    UNION SELECT config_id, bundle, 'MovieMins', unnest(movie_mins_bins) FROM bundles
    UNION SELECT config_id, bundle, 'TVSeasons', unnest(tv_seasons_bins) FROM bundles
    UNION SELECT config_id, bundle, 'NCast', unnest([0, 1, 3, 6, 10, 20, 10000]) FROM bundles WHERE include_n_cast),
ranges AS (
    SELECT *, lead(low) OVER (PARTITION BY config_id, bundle, block ORDER BY low) AS high
    FROM edges WHERE low IS NOT NULL AND (bundle = 'X_core' OR block = 'NCast')),
flags AS (
    SELECT config_id, bundle, title_id, prefix || CASE list_name
               WHEN 'genres' THEN IF(rank <= top_genres, token, 'Other')
               WHEN 'countries' THEN IF(rank <= top_countries, token, 'Other')
               ELSE IF(rank <= top_actors, token, NULL) END AS feature
    FROM entries JOIN ranked USING (list_name, token) JOIN lists USING (list_name)
    JOIN bundles ON bundle = IF(list_name = 'cast_list', 'X_cast', 'X_core')
    UNION
    SELECT config_id, bundle, title_id, format('{{}}:{{}}_{{}}', block, low, high) FROM catalog, ranges
    WHERE CASE WHEN block = 'Year' THEN coalesce(release_year, 0)
               WHEN block = 'NCast' THEN n_cast
               WHEN block = 'MovieMins' AND lower(type) = 'movie' THEN coalesce(duration_mins, 0)
               WHEN block = 'TVSeasons' AND lower(type) LIKE '%tv%' THEN coalesce(duration_seasons, 0)
          END BETWEEN low AND high - 1
    UNION
    SELECT config_id, bundle, title_id, IF(bundle = 'X_core', 'Type_' || type, NULL) FROM catalog, bundles)
SELECT config_id, bundle, title_id,
       coalesce(list(feature ORDER BY feature) FILTER (feature IS NOT NULL), []) AS features
FROM flags GROUP BY ALL
"""

ENCODE_PINNED = f"""{SHARED_CTES},
flags AS (
    SELECT title_id, pinned.token IS NULL AS is_unknown,
           prefix || coalesce(pinned.token, IF(list_name = 'cast_list', NULL, 'Other')) AS feature
    FROM entries JOIN lists USING (list_name) LEFT JOIN pinned_tokens AS pinned USING (list_name, token))
SELECT title_id, list_sort(list_distinct(list(feature))) AS features, count(*) FILTER (is_unknown)::INT AS n_unknown
FROM catalog LEFT JOIN flags USING (title_id) GROUP BY title_id
"""

ENCODE_NEW_TITLES = f"""{SHARED_CTES}
SELECT title_id, features,
       type IS NOT NULL AND type NOT IN (SELECT type FROM catalog WHERE type IS NOT NULL) AS unseen_type
FROM ({encode_features_sql("new_titles")}) JOIN new_titles USING (title_id)
"""

NORMALIZE_FEATURES = f"{SHARED_CTES} SELECT * FROM weights"

IDENTICAL_FEATURE_GROUPS = f"""{SHARED_CTES}
SELECT min(title_id) AS first_title_id, features, count(*) AS n_titles, count(DISTINCT platform) AS n_platforms
FROM core JOIN catalog USING (title_id) GROUP BY features HAVING n_titles > 1
"""
