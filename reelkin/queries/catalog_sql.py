"""DuckDB reference SQL for the queries that build, audit and update the catalog."""

from reelkin.queries.inputs_sql import (
    CATALOG_COLUMNS,
    SHARED_CTES,
    parse_duration_sql,
    trim_sql,
    parse_year_sql,
)


def _changed_columns_sql(columns: str) -> str:
    checks = ", ".join(
        f"IF(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
        for name in columns.split()
    )
    return f"[name FOR name IN [{checks}] IF name IS NOT NULL]"


BUILD_CATALOG = f"{SHARED_CTES} SELECT * FROM catalog"

CATALOG_PREVIEW = f"""{SHARED_CTES}
SELECT row_number() OVER (ORDER BY title_id)::INT AS position, *, count(*) OVER () AS n_rows
FROM catalog QUALIFY position <= 3
"""

TITLE_TOKENS = f"{SHARED_CTES} SELECT * EXCLUDE (platform) FROM entries"

UNPARSED_VALUES = rf"""
SELECT platform, column_name, raw_value, count(*) AS n_rows, min(row_id) AS first_row_id,
       column_name = 'release_year'
           AND regexp_full_match({trim_sql("raw_value")}, '[+-]?[0-9]+\.[0-9]*[1-9][0-9]*') AS fractional
FROM (SELECT platform, row_id, 'release_year' AS column_name, release_year AS raw_value
      FROM title_exports WHERE {parse_year_sql("release_year")} IS NULL
      UNION ALL
      SELECT platform, row_id, 'duration', duration
      FROM title_exports WHERE {parse_duration_sql("duration", "min|minute|season")} IS NULL)
WHERE raw_value IS NOT NULL GROUP BY platform, column_name, raw_value
"""

DROPPED_DUPLICATES = f"""{SHARED_CTES}
SELECT a.row_id, title_id, b.row_id AS kept_row_id,
       {_changed_columns_sql("platform title type release_year duration_mins duration_seasons listed_in country cast_txt")}
           AS differing
FROM listings AS a
JOIN (SELECT DISTINCT ON (title_id) * FROM listings ORDER BY row_id) AS b USING (title_id)
WHERE a.row_id > b.row_id
"""

ID_COLLISIONS = f"""{SHARED_CTES},
widths(width) AS (VALUES (6), (8), (10), (12), (16)),
keys AS (
    SELECT DISTINCT concat_ws('|', platform, coalesce(title, 'nan'), coalesce(release_year::VARCHAR, 'None'),
                              coalesce(type, 'nan')) AS key
    FROM listings),
ids AS (SELECT width, count(*) AS n FROM widths, keys GROUP BY width, sha1(key)[:width])
SELECT width, coalesce(sum(n), 0)::BIGINT AS n_keys, count(n) AS n_ids, count(*) FILTER (n > 1) AS n_shared_ids,
       n_keys - n_ids AS n_lost
FROM widths LEFT JOIN ids USING (width) GROUP BY width
"""

CATALOG_APPEND = f"""{SHARED_CTES}
(SELECT DISTINCT ON (title_id) {CATALOG_COLUMNS}, update_id FROM updates ANTI JOIN catalog USING (title_id)
 WHERE removed IS NOT TRUE ORDER BY update_id)
UNION ALL SELECT *, NULL FROM catalog
"""

CATALOG_UPSERT = f"{SHARED_CTES} SELECT * FROM upserted"

CATALOG_CHANGES = f"""{SHARED_CTES}
SELECT * FROM (
    SELECT title_id,
           CASE WHEN a.platform IS NULL THEN 'added' WHEN b.platform IS NULL THEN 'removed' ELSE 'changed' END
               AS change_kind,
           coalesce(b.platform, a.platform) AS platform,
           IF(b.platform IS NULL, a.title, b.title) AS title,
           IF(change_kind = 'changed', {_changed_columns_sql("duration_mins duration_seasons genres countries cast_list")}, [])
               AS differing
    FROM catalog AS a FULL JOIN upserted AS b USING (title_id))
WHERE change_kind <> 'changed' OR len(differing) > 0
"""
