"""DuckDB SQL for the queries that profile the catalog and compare platforms."""

from reelkin.queries.inputs_sql import SHARED_CTES, rank_tokens_sql

# The outer join keeps a row for every column when the catalog is empty.
PROFILE_CTES = f"""{SHARED_CTES},
padded AS (SELECT catalog.* FROM (SELECT 1) LEFT JOIN catalog ON true),
cells AS (
    FROM (SELECT platform AS sender, IF(platform IS NULL, NULL, COLUMNS(*) IS NULL) AS '\\0' FROM padded)
    UNPIVOT INCLUDE NULLS (is_null FOR column_name IN (* EXCLUDE (sender)))),
numbers AS (
    SELECT platform, unnest(['release_year', 'duration_mins', 'duration_seasons']) AS measure,
           unnest([release_year, duration_mins, duration_seasons]) AS x
    FROM padded)
"""

SUMMARY_AGGREGATES = """count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x::DOUBLE, 0.25) AS p25, quantile_cont(x::DOUBLE, 0.5) AS p50, quantile_cont(x::DOUBLE, 0.75) AS p75,
    max(x) AS max_value"""

EXPLORE_CATALOG = f"""{PROFILE_CTES}
SELECT 'shape' AS section, 'catalog' AS item, 'rows' AS stat, count(*)::DOUBLE AS value FROM catalog
UNION ALL SELECT 'shape', 'catalog', 'columns', 16
UNION ALL SELECT 'platform', platform, 'count', count(*) FROM catalog GROUP BY platform
UNION ALL SELECT 'type', type, 'count', count(*) FROM catalog WHERE type IS NOT NULL GROUP BY type
UNION ALL (SELECT 'missing', column_name, 'share', avg(is_null::INT) AS share
           FROM cells GROUP BY column_name ORDER BY share DESC, column_name LIMIT 15)
UNION ALL SELECT 'numeric', measure, unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
                 unnest([n_values, mean, std, min_value, p25, p50, p75, max_value])
          FROM (SELECT measure, {SUMMARY_AGGREGATES} FROM numbers GROUP BY measure)
UNION ALL SELECT list_name, token, 'count', occurrences FROM ranked WHERE list_name <> 'cast_list' AND rank <= 20
"""

PLATFORM_NULL_RATES = f"""{PROFILE_CTES}
SELECT sender AS platform, column_name, count(*) AS n_titles, count(*) FILTER (is_null) AS n_null,
       n_null / n_titles AS null_share
FROM cells WHERE sender IS NOT NULL GROUP BY sender, column_name
"""

PLATFORM_NUMERIC_SUMMARY = f"""{PROFILE_CTES}
SELECT platform, measure, {SUMMARY_AGGREGATES} FROM numbers WHERE platform IS NOT NULL GROUP BY ALL
"""

PLATFORM_TOP_TOKENS = f"{SHARED_CTES} {rank_tokens_sql('entries', 'platform, list_name')} QUALIFY rank <= 20"

LIST_SIZE_DISTRIBUTION = f"""{SHARED_CTES}
SELECT list_name, list_size, count(*) AS n_titles, n_titles / (SELECT count(*) FROM catalog) AS share,
       sum(n_titles) OVER (PARTITION BY list_name ORDER BY list_size) / (SELECT count(*) FROM catalog)
           AS cumulative_share
FROM (SELECT unnest(['genres', 'countries', 'cast_list']) AS list_name,
             unnest([n_genres, n_countries, n_cast]) AS list_size FROM catalog)
GROUP BY list_name, list_size
"""

GENRE_COOCCURRENCE = f"""{SHARED_CTES},
listed AS (
    SELECT title_id, token, count(*) OVER (PARTITION BY token) AS n
    FROM entries WHERE list_name = 'genres' GROUP BY title_id, token)
SELECT a.token AS genre_a, b.token AS genre_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       n_both * (SELECT count(*) FROM catalog) / (a.n * b.n) AS lift
FROM listed AS a JOIN listed AS b ON a.title_id = b.title_id AND a.token < b.token GROUP BY a.token, b.token, a.n, b.n
"""

PLATFORM_OVERLAP = f"""{SHARED_CTES},
works AS (
    SELECT platform, title, release_year, type, count(*) OVER (PARTITION BY platform) AS n
    FROM catalog WHERE title IS NOT NULL)
SELECT a.platform AS platform_a, b.platform AS platform_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
       n_shared / (a.n + b.n - n_shared) AS jaccard
FROM works AS a JOIN works AS b ON a.title = b.title AND a.platform < b.platform
 AND a.release_year IS NOT DISTINCT FROM b.release_year AND a.type IS NOT DISTINCT FROM b.type
GROUP BY a.platform, b.platform, a.n, b.n
"""

PLATFORM_SIMILARITY = f"""{SHARED_CTES},
profiles AS (
    SELECT platform, n, list(share ORDER BY feature) AS profile, max(share) = 0 AS is_zero
    FROM (SELECT platform, feature, count(*) AS n, avg((feature IN features)::INT) AS share
          FROM catalog JOIN core USING (title_id), core_space GROUP BY ALL)
    GROUP BY platform, n)
SELECT a.platform AS platform_a, b.platform AS platform_b,
       IF(a.is_zero OR b.is_zero, 0, list_cosine_similarity(a.profile, b.profile)) AS cosine_similarity,
       a.n AS n_a, b.n AS n_b
FROM profiles AS a JOIN profiles AS b ON a.platform < b.platform
"""
