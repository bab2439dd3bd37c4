"""DuckDB SQL reference queries for the word jobs."""

_WORDS = """
words AS (
    SELECT line_id, received_at, time_bucket(INTERVAL 5 SECOND, received_at) AS window_start,
        generate_subscripts(pieces, 1)::integer AS word_no, unnest(pieces) AS word
    FROM (SELECT *, string_split(rtrim(line_text, ' '), ' ') AS pieces FROM text_lines)
    WHERE NOT regexp_full_match(line_text, ' +'))"""

LINE_TOKENS = f"WITH {_WORDS} SELECT line_id, word_no, word FROM words"

WORD_COUNTS = (
    f"WITH {_WORDS} SELECT word, count(*) AS occurrences FROM words GROUP BY word"
)

DAILY_WORD_COUNTS = f"""
WITH {_WORDS}
SELECT received_at::date AS line_date, word, count(*) AS occurrences
FROM words WHERE word <> '' GROUP BY ALL"""

WINDOW_WORD_COUNTS = f"""
WITH {_WORDS}
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word,
    count(*) AS occurrences, '(' || word || ',' || count(*) || ')' AS printed
FROM words GROUP BY window_start, word"""

WINDOW_TOP_WORDS = f"""
WITH {_WORDS}
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word))::integer AS place,
    word, count(*) AS occurrences
FROM words WHERE word <> '' GROUP BY window_start, word QUALIFY place <= 3"""

FILTERED_LEFT_AND_RIGHT = """
SELECT tally, word FROM word_tallies WHERE feed = 'left' AND word LIKE 'F%'
UNION ALL
SELECT tally, word FROM word_tallies WHERE feed = 'right'"""

MERGED_TALLIES = f"""
WITH {_WORDS},
counted AS (SELECT word, count(*) AS n FROM words GROUP BY word),
reported AS (
    SELECT word, sum(tally)::bigint AS n FROM word_tallies WHERE word IS NOT NULL GROUP BY word)
SELECT word, coalesce(counted.n, 0) AS from_text, coalesce(reported.n, 0) AS from_tallies,
    from_text + from_tallies AS total
FROM counted FULL JOIN reported USING (word)"""
