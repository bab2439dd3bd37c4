"""DuckDB reference queries for the book jobs."""

_FEED = """
feed AS (
    SELECT DISTINCT *, book_id IS NOT NULL AND coalesce(length(title), 0) <= 100
        AND coalesce(length(authors), 0) <= 100 AS is_valid
    FROM book_feed),
first_valid AS (
    SELECT * FROM feed WHERE is_valid QUALIFY feed_id = min(feed_id) OVER (PARTITION BY book_id)),
last_valid AS (
    SELECT * FROM feed WHERE is_valid QUALIFY feed_id = max(feed_id) OVER (PARTITION BY book_id)),
kept AS (
    SELECT book_id, title, authors, pub_year, false AS inserted FROM book_catalog
    UNION ALL
    SELECT book_id, title, authors, pub_year, true FROM first_valid
    WHERE book_id NOT IN (SELECT book_id FROM book_catalog))"""

CATALOG_KEEPING_FIRST = f"WITH {_FEED} SELECT * FROM kept"

CATALOG_KEEPING_LATEST = f"""
WITH {_FEED}
SELECT f.book_id, f.title, f.authors, f.pub_year, CASE
    WHEN c.book_id IS NULL THEN 'inserted'
    WHEN f.title IS DISTINCT FROM c.title OR f.authors IS DISTINCT FROM c.authors
        OR f.pub_year IS DISTINCT FROM c.pub_year THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM last_valid f LEFT JOIN book_catalog c ON f.book_id = c.book_id
UNION ALL
SELECT book_id, title, authors, pub_year, 'unchanged' FROM book_catalog
WHERE book_id NOT IN (SELECT book_id FROM last_valid)"""

FEED_OUTCOMES = f"""
WITH {_FEED}
SELECT * EXCLUDE (is_valid), CASE
    WHEN NOT is_valid THEN 'invalid'
    WHEN feed_id IN (SELECT feed_id FROM first_valid) THEN 'inserted'
    ELSE 'duplicate_key' END AS outcome
FROM feed"""

FEED_PROBLEMS = """
SELECT feed_id, 'null_id' AS problem, book_id, NULL::integer AS actual_length
FROM book_feed WHERE book_id IS NULL
UNION
SELECT feed_id, 'title_too_long', book_id, length(title)::integer
FROM book_feed WHERE length(title) > 100
UNION
SELECT feed_id, 'authors_too_long', book_id, length(authors)::integer
FROM book_feed WHERE length(authors) > 100"""

IGNORED_CHANGES = f"""
WITH {_FEED}
SELECT feed_id, book_id, if(inserted, 'feed', 'catalog') AS kept_from,
    f.title IS DISTINCT FROM k.title AS title_differs,
    f.authors IS DISTINCT FROM k.authors AS authors_differ,
    f.pub_year IS DISTINCT FROM k.pub_year AS year_differs
FROM feed f JOIN kept k USING (book_id)
WHERE is_valid AND (title_differs OR authors_differ OR year_differs)"""

AUTHOR_ROWS = """
SELECT book_id, generate_subscripts(names, 1)::integer AS author_no, unnest(names) AS author
FROM (
    SELECT book_id,
        [trim(part, ' ') FOR part IN string_split(authors, ',') IF trim(part, ' ') <> ''] AS names
    FROM book_catalog)"""
