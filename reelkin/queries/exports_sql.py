"""DuckDB SQL for the CSV export queries. Assumes the files have well-formed quoting."""

from reelkin.functions.csv_text import NULL_MARKERS
from reelkin.operators.catalog import RAW_COLUMN_MAPPING
from reelkin.queries.inputs_sql import CATALOG_COLUMNS, parse_listings_sql

_CELL_PROJECTIONS = ", ".join(
    f"[IF(cell IN {NULL_MARKERS}, NULL, cell) FOR cell IN cells][list_position(header, '{source_col}')] AS {target_col}"
    for source_col, target_col in RAW_COLUMN_MAPPING.items()
)

EXPORT_CTES = rf"""
WITH texts AS (
    SELECT file_id, platform,
           [regexp_replace(line, '\r$', '')
            FOR line IN regexp_extract_all(regexp_replace(content, '^\x{{feff}}', ''), '(?:"[^"]*"|[^"\n])+')
            IF NOT regexp_full_match(line, '[ \t]*\r?')] AS lines
    FROM export_files),
tables AS (
    SELECT file_id, platform,
           [[IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
             FOR cell IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)] FOR line IN lines] AS lines
    FROM texts),
files AS (
    SELECT file_id, platform, lines[1] AS header, lines[2:] AS records,
           [name FOR name IN {list(RAW_COLUMN_MAPPING)} IF NOT list_contains(lines[1], name)] AS missing
    FROM tables),
scanned AS (
    SELECT file_id, record_no, platform, {_CELL_PROJECTIONS}
    FROM (SELECT file_id, platform, header, generate_subscripts(records, 1) AS record_no, unnest(records) AS cells
          FROM files WHERE len(missing) = 0)
    WHERE len(cells) <= len(header)),
kept AS (
    SELECT * FROM ({parse_listings_sql("scanned")}) JOIN platforms USING (platform)
    QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY source_rank, file_id, record_no) = 1)
"""

SCAN_EXPORTS = f"{EXPORT_CTES} SELECT * FROM scanned"

CHECK_EXPORT_FILES = f"""{EXPORT_CTES}
SELECT platform, file_id,
       CASE WHEN file_id IS NULL THEN 'no_file' WHEN source_rank IS NULL THEN 'unknown_platform'
            WHEN header IS NULL THEN 'empty' WHEN len(files.missing) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       IF(status = 'missing_columns', files.missing, []) AS missing,
       IF(status = 'ok', len(records), NULL) AS n_records,
       IF(status = 'ok', len([1 FOR cells IN records IF len(cells) > len(header)]), NULL) AS n_withheld
FROM files FULL JOIN platforms USING (platform)
"""

CATALOG_FROM_CSV = f"""{EXPORT_CTES}
SELECT {CATALOG_COLUMNS}, row_number() OVER (ORDER BY source_rank, file_id, record_no) AS position FROM kept
"""
