"""Reference SQL (DuckDB dialect) for the shared derived tables.

Each constant is the body of a CTE over the raw tables registered as views under
their own names. The per-job reference queries in the ``plans`` modules build on
them; tests run both engines on the same tables and compare the results.
"""

# The books table: valid catalog lines numbered in line order.
CATALOG_CTE = r"""
catalog_lines AS (
    SELECT line_no,
           regexp_extract_all(regexp_extract(value, 'VALUES\s*\((.*)\)\s*;?\s*$', 1),
                              '''(?:[^''\\]|\\.)*''|[^,''\s][^,]*') AS tok
    FROM book_dump
    WHERE starts_with(value, 'INSERT')
),
catalog_good AS (
    SELECT line_no, tok FROM catalog_lines
    WHERE len(tok) = 8 AND regexp_matches(tok[4], '^\s*-?[0-9]+\s*$')
),
catalog AS (
    SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS book_id,
           CASE WHEN starts_with(tok[1], '''') THEN regexp_replace(substr(tok[1], 2, length(tok[1]) - 2), '\\(.)', '\1', 'g') ELSE tok[1] END AS isbn,
           CASE WHEN starts_with(tok[2], '''') THEN regexp_replace(substr(tok[2], 2, length(tok[2]) - 2), '\\(.)', '\1', 'g') ELSE tok[2] END AS title,
           CASE WHEN starts_with(tok[3], '''') THEN regexp_replace(substr(tok[3], 2, length(tok[3]) - 2), '\\(.)', '\1', 'g') ELSE tok[3] END AS author,
           CASE WHEN starts_with(tok[7], '''') THEN regexp_replace(substr(tok[7], 2, length(tok[7]) - 2), '\\(.)', '\1', 'g') ELSE tok[7] END AS url
    FROM catalog_good
)"""

# White space stripped from the ends of dump and log fields: space, tab, line feed,
# carriage return, form feed and vertical tab.
BLANKS_SQL = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

# Good lines of the submitted-scores log as typed rows.
LOGGED_CTE = rf"""
log_fields AS (
    SELECT value, string_split(value, ';') AS parts FROM rating_log
),
log_parsed AS (
    SELECT value,
           len(parts) >= 3 AS enough,
           trim(parts[1], {BLANKS_SQL} || '"') AS u,
           trim(parts[2], {BLANKS_SQL} || '"') AS b,
           trim(parts[3], {BLANKS_SQL} || '"') AS s
    FROM log_fields
),
log_typed AS (
    SELECT value,
           enough
           AND regexp_matches(u, '^[+-]?[0-9]+$') AND TRY_CAST(u AS INTEGER) IS NOT NULL
           AND regexp_matches(b, '^[+-]?[0-9]+$') AND TRY_CAST(b AS INTEGER) IS NOT NULL
           AND regexp_matches(s, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
           AND isfinite(TRY_CAST(TRY_CAST(s AS DOUBLE) AS FLOAT)) AS ok,
           TRY_CAST(u AS INTEGER) AS user_id, TRY_CAST(b AS INTEGER) AS book_id,
           TRY_CAST(TRY_CAST(s AS DOUBLE) AS FLOAT) AS rating
    FROM log_parsed
),
logged AS (
    SELECT user_id, book_id, rating FROM log_typed WHERE ok
)"""

# Good lines of the historical ratings dump, resolved to book IDs.
HISTORY_CTE = rf"""
dump_parsed AS (
    SELECT line_no, value,
           string_split(trim(value, {BLANKS_SQL}), ';') AS parts,
           trim(value, {BLANKS_SQL}) AS line
    FROM rating_dump
),
dump_typed AS (
    SELECT line_no, value, parts,
           trim(parts[1], '"') AS u,
           trim(parts[2], '"') AS isbn,
           trim(parts[3], '"') AS r
    FROM dump_parsed
    WHERE line <> '"User-ID";"ISBN";"Book-Rating"'
),
dump_checked AS (
    SELECT line_no, value, isbn,
           len(parts) = 3
           AND regexp_matches(u, '^[+-]?[0-9]+$') AND TRY_CAST(u AS INTEGER) IS NOT NULL
           AND regexp_matches(r, '^[+-]?[0-9]+$') AND TRY_CAST(r AS INTEGER) IS NOT NULL AS ok,
           TRY_CAST(u AS INTEGER) AS user_id, TRY_CAST(r AS INTEGER) AS rating
    FROM dump_typed
),
isbn_index AS (
    SELECT isbn, max(book_id) AS book_id FROM catalog GROUP BY isbn
),
history AS (
    SELECT d.user_id, i.book_id, CAST(d.rating AS FLOAT) AS rating
    FROM dump_checked d JOIN isbn_index i ON d.isbn = i.isbn
    WHERE d.ok AND d.rating <> 0
)"""
