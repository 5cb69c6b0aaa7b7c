"""Shared DuckDB CTEs and SQL builders. The CTEs used by most queries form a single ``WITH`` clause."""

from itertools import pairwise

WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"

CATALOG_COLUMNS = """title_id, platform, title, type, release_year, duration_mins, duration_seasons,
    listed_in, country, cast_txt, genres, countries, cast_list, n_genres, n_countries, n_cast"""


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_year_sql(expr: str) -> str:
    return rf"try_cast(regexp_extract({trim_sql(expr)}, '^([+-]?[0-9]+)(\.0+)?$', 1) AS BIGINT)"


def parse_duration_sql(expr: str, unit_pattern: str) -> str:
    lowercased = f"translate({trim_sql(expr)}, 'AEIMNOSTU', 'aeimnostu')"
    return f"try_cast(regexp_extract({lowercased}, '^([0-9]+){WHITESPACE_PATTERN}*({unit_pattern})s?$', 1) AS BIGINT)"


def split_tokens_sql(expr: str) -> str:
    return f"[t FOR t IN [{trim_sql('part')} FOR part IN string_split(coalesce({expr}, ''), ',')] IF t <> '']"


def parse_listings_sql(table: str) -> str:
    """Return SQL that parses raw listings and adds the derived catalog columns, without deduplicating."""
    return f"""
    SELECT *,
           sha1(concat_ws('|', platform, coalesce(title, 'nan'), coalesce(release_year::VARCHAR, 'None'),
                          coalesce(type, 'nan')))[:12] AS title_id,
           len(genres)::INT AS n_genres, len(countries)::INT AS n_countries, len(cast_list)::INT AS n_cast
    FROM (SELECT * REPLACE ({parse_year_sql("release_year")} AS release_year),
                 {parse_duration_sql("duration", "min|minute")} AS duration_mins,
                 {parse_duration_sql("duration", "season")} AS duration_seasons,
                 {split_tokens_sql("listed_in")} AS genres,
                 {split_tokens_sql("country")} AS countries,
                 {split_tokens_sql("cast_txt")} AS cast_list
          FROM {table})"""


def explode_entries_sql(catalog_table: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT title_id, platform, '{name}' AS list_name, (generate_subscripts({name}, 1) - 1)::INT AS position,
                   unnest({name}) AS token, len({name})::INT AS list_size FROM {catalog_table}"""
        for name in ("genres", "countries", "cast_list")
    )


def rank_tokens_sql(entry_table: str, group_by: str = "list_name") -> str:
    return f"""
    SELECT {group_by},
           row_number() OVER (PARTITION BY {group_by} ORDER BY count(*) DESC, min((title_id, position)))::INT AS rank,
           token, count(*) AS occurrences, count(DISTINCT title_id) AS n_titles
    FROM {entry_table} GROUP BY {group_by}, token"""


def _bin_values_sql(block: str, edges: tuple[int, ...]) -> str:
    return ", ".join(
        f"('{block}', {low}, {high}, '{block}:{low}_{high}')"
        for low, high in pairwise(edges)
    )


def encode_features_sql(table: str, key: str = "title_id") -> str:
    """Return SQL that encodes parsed listings as core features using the vocabularies and types from ``catalog``."""
    return f"""
    SELECT {key}, coalesce(list(feature ORDER BY feature) FILTER (feature IS NOT NULL), []) AS features
    FROM (SELECT {key}, 'Genre:' || IF(token IN (SELECT token FROM vocabulary WHERE list_name = 'genres'),
                                       token, 'Other') AS feature
          FROM (SELECT {key}, unnest(genres) AS token FROM {table})
          UNION
          SELECT {key}, 'Country:' || IF(token IN (SELECT token FROM vocabulary WHERE list_name = 'countries'),
                                         token, 'Other')
          FROM (SELECT {key}, unnest(countries) AS token FROM {table})
          UNION
          SELECT {key}, IF(type IN (SELECT type FROM catalog), 'Type_' || type, NULL) FROM {table}
          UNION
          SELECT {key}, feature FROM {table}, bins
          WHERE CASE WHEN block = 'Year' THEN coalesce(release_year, 0)
                     WHEN block = 'NCast' THEN n_cast
                     WHEN block = 'MovieMins' AND lower(type) = 'movie' THEN coalesce(duration_mins, 0)
                     WHEN block = 'TVSeasons' AND lower(type) LIKE '%tv%' THEN coalesce(duration_seasons, 0)
                END BETWEEN low AND high - 1)
    GROUP BY {key}"""


SHARED_CTES = f"""
WITH RECURSIVE
listings AS ({parse_listings_sql("title_exports")}),
catalog AS (
    SELECT {CATALOG_COLUMNS} FROM listings QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY row_id) = 1),
updates AS ({parse_listings_sql("(SELECT DISTINCT * FROM title_updates)")}),
latest AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1),
upserted AS (
    SELECT {CATALOG_COLUMNS}, update_id FROM latest WHERE removed IS NOT TRUE
    UNION ALL SELECT *, NULL FROM catalog ANTI JOIN latest USING (title_id)),
new_titles AS (SELECT * FROM upserted ANTI JOIN catalog USING (title_id)),
entries AS ({explode_entries_sql("catalog")}),
ranked AS ({rank_tokens_sql("entries")}),
lists(list_name, prefix, size) AS (
    VALUES ('genres', 'Genre:', 30), ('countries', 'Country:', 25), ('cast_list', 'Actor:', 200)),
vocabulary AS (SELECT ranked.*, prefix || token AS feature FROM ranked JOIN lists USING (list_name) WHERE rank <= size),
bins(block, low, high, feature) AS (
    VALUES {_bin_values_sql("Year", (0, 1980, 1990, 2000, 2010, 2020, 2030))},
           {_bin_values_sql("MovieMins", (0, 60, 80, 100, 120, 150, 10000))},
           {_bin_values_sql("TVSeasons", (0, 1, 2, 3, 5, 10, 100))},
           {_bin_values_sql("NCast", (0, 1, 3, 6, 10, 20, 10000))}),
core AS ({encode_features_sql("catalog")}),
core_space AS (
    SELECT feature FROM vocabulary WHERE list_name <> 'cast_list'
    UNION SELECT unnest(['Genre:Other', 'Country:Other'])
    UNION SELECT 'Type_' || type FROM catalog WHERE type IS NOT NULL
    UNION SELECT feature FROM bins),
cast_flags AS (
    SELECT title_id, coalesce(list(feature ORDER BY feature) FILTER (feature IS NOT NULL), []) AS features
    FROM (SELECT title_id, feature FROM entries JOIN vocabulary USING (list_name, token) WHERE list_name = 'cast_list'
          UNION
          SELECT title_id, feature FROM catalog LEFT JOIN bins ON block = 'NCast' AND n_cast BETWEEN low AND high - 1)
    GROUP BY title_id),
cast_space AS (
    SELECT feature FROM vocabulary WHERE list_name = 'cast_list' UNION SELECT feature FROM bins WHERE block = 'NCast'),
weights AS (SELECT title_id, unnest(features) AS feature, 1 / sqrt(len(features)) AS weight FROM core),
labelled AS (
    SELECT title_id, min(cluster) AS cluster FROM title_labels SEMI JOIN catalog USING (title_id)
    WHERE cluster IS NOT NULL GROUP BY title_id),
sizes AS (SELECT cluster, count(*) AS size FROM labelled GROUP BY cluster),
centres AS (
    SELECT cluster, list(feature ORDER BY feature) AS names, list(coalesce(total, 0) / size ORDER BY feature) AS centre
    FROM sizes CROSS JOIN core_space
    LEFT JOIN (SELECT cluster, feature, sum(weight) AS total FROM weights JOIN labelled USING (title_id) GROUP BY ALL)
         USING (cluster, feature)
    GROUP BY cluster)
"""

# Euclidean distance between a row's L2-normalized ``features`` and a centroid in ``centres``.
CENTRE_DISTANCE_EXPR = "list_distance([IF(name IN features, 1 / sqrt(len(features)), 0) FOR name IN names], centre)"


def nearest_centres_sql(table: str, key: str) -> str:
    """Return SQL that adds the nearest centroid's ``cluster`` and ``distance`` to a table with ``features``."""
    return f"""
    SELECT DISTINCT ON ({key}) * FROM (
        SELECT own.*, cluster, {CENTRE_DISTANCE_EXPR} AS distance FROM {table} AS own LEFT JOIN centres ON true
        QUALIFY (distance ^ 2 > min(distance ^ 2) OVER (PARTITION BY {key}) + 1e-12) IS NOT TRUE)
    ORDER BY cluster"""


def encode_bitstrings_sql(table: str, feature_space: str) -> str:
    """Return SQL that encodes each feature list as a bit string (``bits``) with its active feature count (``n``)."""
    return f"""
    SELECT title_id, len(features) AS n,
           string_agg((feature IN features)::INT::VARCHAR, '' ORDER BY feature)::BIT AS bits
    FROM {table}, {feature_space} GROUP BY title_id, n"""
