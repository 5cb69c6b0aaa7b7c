"""DuckDB SQL for the single-step queries."""

from reelkin.queries.dense_sql import VECTOR_CTES
from reelkin.queries.exploration_sql import PROFILE_CTES, SUMMARY_AGGREGATES
from reelkin.queries.inputs_sql import SHARED_CTES


def _filter_flags_sql(prefix_pattern: str) -> str:
    return f"[name FOR name IN features IF regexp_matches(name, '^({prefix_pattern})')]"


def _bin_lookup_sql(block: str, column: str) -> str:
    range_condition = f"coalesce({column}, 0) BETWEEN low AND high - 1"
    return f"(SELECT feature FROM bins WHERE block = '{block}' AND {range_condition}) AS {column}"


CONFORM_SCHEMA = """
SELECT row_id, platform, title, type, release_year, duration, listed_in, country, cast_txt FROM title_exports
"""

COERCE_NUMERIC = f"""{SHARED_CTES}
SELECT row_id, title_exports.release_year, listings.release_year AS parsed_year
FROM title_exports JOIN listings USING (row_id)
"""

PARSE_DURATION = (
    f"{SHARED_CTES} SELECT row_id, duration_mins, duration_seasons FROM listings"
)

SPLIT_MULTI_VALUE = (
    f"{SHARED_CTES} SELECT row_id, genres, countries, cast_list FROM listings"
)

LIST_SIZES = (
    f"{SHARED_CTES} SELECT title_id, n_genres, n_countries, n_cast FROM catalog"
)

STABLE_ID = f"{SHARED_CTES} SELECT row_id, title_id FROM listings"

DEDUP_KEEP_FIRST = f"{SHARED_CTES} SELECT title_id, min(row_id) AS row_id FROM listings GROUP BY title_id"

VALUE_COUNTS = f"""{SHARED_CTES}
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) AS rank
FROM (SELECT 'platform' AS column_name, platform AS value, count(*) AS n_rows FROM catalog GROUP BY platform
      UNION ALL SELECT 'type', type, count(*) FROM catalog WHERE type IS NOT NULL GROUP BY type)
"""

NULL_RATES = f"""{PROFILE_CTES}
SELECT column_name, count(is_null) AS n_rows, count(*) FILTER (is_null) AS n_null, avg(is_null::INT) AS null_share,
       row_number() OVER (ORDER BY n_null DESC, column_name)::INT AS rank
FROM cells GROUP BY column_name QUALIFY rank <= 15
"""

DESCRIBE_NUMERIC = (
    f"{PROFILE_CTES} SELECT measure, {SUMMARY_AGGREGATES} FROM numbers GROUP BY measure"
)

TOKEN_FREQUENCIES = (
    f"{SHARED_CTES} SELECT * FROM ranked WHERE list_name <> 'cast_list' AND rank <= 20"
)

MULTI_HOT_OTHER = f"""{SHARED_CTES}
SELECT title_id, {_filter_flags_sql("Genre:")} AS genres, {_filter_flags_sql("Country:")} AS countries FROM core
"""

MULTI_HOT_CLOSED = f"{SHARED_CTES} SELECT title_id, {_filter_flags_sql('Actor:')} AS cast_list FROM cast_flags"

ONE_HOT = f"{SHARED_CTES} SELECT title_id, 'Type_' || type AS type_flag FROM catalog"

BIN_ONE_HOT = f"""{SHARED_CTES}
SELECT title_id, {_bin_lookup_sql("Year", "release_year")}, {_bin_lookup_sql("MovieMins", "duration_mins")},
       {_bin_lookup_sql("TVSeasons", "duration_seasons")}, {_bin_lookup_sql("NCast", "n_cast")}
FROM catalog
"""

MASK_BY_TYPE = f"{SHARED_CTES} SELECT title_id, {_filter_flags_sql('MovieMins:|TVSeasons:')}[1] AS duration_flag FROM core"

L2_NORMALIZE = f"{VECTOR_CTES} SELECT vec_id, unit FROM usable"

METRIC_TOP_K = f"""{SHARED_CTES}
SELECT row_number() OVER (ORDER BY jaccard_score DESC, neighbor_title_id)::INT AS rank, * FROM (
    SELECT y.title_id AS neighbor_title_id,
           coalesce(len(list_intersect(x.features, y.features)) / nullif(list_unique(x.features || y.features), 0), 1)
               - 1 AS jaccard_score
    FROM (FROM core ORDER BY title_id LIMIT 1) AS x JOIN core AS y ON x.title_id <> y.title_id)
QUALIFY rank <= 10
"""
