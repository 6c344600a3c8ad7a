"""DuckDB SQL equivalents of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
        FROM documents),
    occurrences AS (
        SELECT lang, size,
            unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
        FROM pieces, range(1, 4) AS sizes(size)),
    counts AS (SELECT lang, size, words, count(*) AS f FROM occurrences GROUP BY ALL),
    totals AS (SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE size = 1 GROUP BY lang),
    candidates AS (SELECT lang, size, words, f AS a FROM counts WHERE size >= 2 AND f >= 10),
    held AS (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE size = 3),
    cuts AS (
        SELECT *, unnest(range(1, size)) AS k FROM candidates c
        WHERE NOT EXISTS (FROM held WHERE lang = c.lang AND words = c.words AND 100 * a >= 50 * c.a)),
    weakest AS (
        SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
            CAST(1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f) AS BIGINT) AS score
        FROM cuts
            JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
            JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
