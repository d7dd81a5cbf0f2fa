WITH texts AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM texts
), occurrences AS (
    SELECT lang, size, unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
), counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, f AS a FROM counts WHERE size >= 2 AND f >= 30
), inside AS (
    SELECT lang, a AS longer, array_to_string(part, ' ') AS phrase
    FROM (SELECT *, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part FROM candidates)
    WHERE len(part) < size
), cuts AS (
    SELECT c.*, unnest(range(1, size)) AS k
    FROM candidates c ANTI JOIN inside i ON i.lang = c.lang AND i.phrase = c.phrase AND 100 * longer >= 80 * a
), scored AS (
    SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r, (2000000::HUGEINT * a // (x.f + y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(words[:k], ' ')
    JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
