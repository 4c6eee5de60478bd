-- uses: cleaned
-- levenshtein() counts bytes, so it only narrows the pairs; the edit is checked on characters.
WITH RECURSIVE names AS (
    SELECT commercial_name AS name, count(*) AS row_count
    FROM cleaned
    WHERE commercial_name IS NOT NULL
    GROUP BY ALL
),
near AS (
    SELECT x.name AS a, y.name AS b, unnest(generate_series(1, length(x.name))) AS i
    FROM names x
    JOIN names y ON length(x.name) - length(y.name) IN (0, 1) AND levenshtein(x.name, y.name) <= 4
),
edits AS (
    SELECT a, b
    FROM near
    WHERE left(a, i - 1) = left(b, i - 1)
        AND substr(a, i + 1) = substr(b, i + 1 - (length(a) - length(b)))
),
links AS (SELECT a, b FROM edits UNION SELECT b, a FROM edits),
reach AS (
    SELECT name, name AS other FROM names
    UNION
    SELECT r.name, l.b FROM reach r JOIN links l ON l.a = r.other
)
SELECT
    own.name AS commercial_name,
    own.row_count,
    first(member.name ORDER BY member.row_count DESC, member.name) AS canonical_name,
    count(*) AS group_size
FROM reach
JOIN names own ON own.name = reach.name
JOIN names member ON member.name = reach.other
GROUP BY own.name, own.row_count
