"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from reelkin.queries.catalog_sql import CATALOG_UPSERT
from reelkin.queries.exports_sql import EXPORT_CTES
from reelkin.queries.inputs_sql import (
    CATALOG_COLUMNS,
    SHARED_CTES,
    encode_features_sql,
    explode_entries_sql,
    nearest_centres_sql,
)
from reelkin.queries.similarity_sql import SIMILAR_TITLES_BATCH

_ARRIVALS_CTE = (
    f"{SHARED_CTES}, arrivals AS (SELECT * FROM updates WHERE removed IS NOT TRUE)"
)

STREAM_EXPORT_FILES = (
    f"{EXPORT_CTES} SELECT {CATALOG_COLUMNS}, file_id, record_no FROM kept"
)

STREAM_CATALOG_UPSERT = CATALOG_UPSERT

STREAM_TOKEN_COUNTS = f"""{SHARED_CTES}
SELECT list_name, token, count(*) AS occurrences, count(DISTINCT title_id) AS n_titles
FROM ({explode_entries_sql("upserted")}) GROUP BY ALL
"""

STREAM_ASSIGN_CLUSTERS = f"""{_ARRIVALS_CTE},
described AS (
    SELECT update_id, title_id, features FROM arrivals JOIN ({encode_features_sql("arrivals", "update_id")}) USING (update_id))
{nearest_centres_sql("described", "update_id")}
"""

STREAM_VOCABULARY_MISSES = f"""{_ARRIVALS_CTE},
known AS (
    SELECT coalesce(list(token) FILTER (list_name = 'genres'), []) AS top_genres,
           coalesce(list(token) FILTER (list_name = 'countries'), []) AS top_countries,
           (SELECT coalesce(list(DISTINCT type) FILTER (type IS NOT NULL), []) FROM catalog) AS types
    FROM vocabulary)
SELECT coalesce(changed_at, arrived_at)::DATE AS change_day, platform, count(*) AS n_updates,
       count(*) FILTER (NOT list_has_all(top_genres, genres)) AS n_genre_misses,
       count(*) FILTER (NOT list_has_all(top_countries, countries)) AS n_country_misses,
       count(*) FILTER (NOT list_contains(types, type)) AS n_unseen_types
FROM arrivals, known GROUP BY ALL
"""

STREAM_SEARCH_REQUESTS = SIMILAR_TITLES_BATCH
