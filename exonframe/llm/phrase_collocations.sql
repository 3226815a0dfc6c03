-- The collocations of every language by counting all phrases of up to three words.
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
    unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), split AS (
  SELECT lang, row_number() OVER () AS id, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda w: w <> '') AS words FROM pieces
), placed AS (
  SELECT lang, id, unnest(words) AS w1, unnest(range(len(words))) AS i FROM split
), followed AS (
  SELECT lang, w1, lead(w1) OVER piece AS w2, lead(w1, 2) OVER piece AS w3 FROM placed WINDOW piece AS (PARTITION BY id ORDER BY i)
), grams AS (
  SELECT lang, 1 AS size, w1 AS phrase, count(*) AS f FROM followed GROUP BY ALL
  UNION ALL SELECT lang, 2, w1 || ' ' || w2, count(*) FROM followed WHERE w2 IS NOT NULL GROUP BY ALL
  UNION ALL SELECT lang, 3, w1 || ' ' || w2 || ' ' || w3, count(*) FROM followed WHERE w3 IS NOT NULL GROUP BY ALL
), total AS (
  SELECT lang, sum(f)::BIGINT AS n FROM grams WHERE size = 1 GROUP BY lang
), candidates AS (
  SELECT lang, size, phrase, f AS a, string_split(phrase, ' ') AS w FROM grams WHERE size > 1 AND f >= 10
), cuts AS (
  SELECT c.*, k, first.f AS l, rest.f AS r, (1000000::HUGEINT * a * a // (first.f::HUGEINT * rest.f))::BIGINT AS score
  FROM candidates c, (VALUES (1), (2)) AS places(k)
  JOIN grams first ON first.lang = c.lang AND first.phrase = array_to_string(w[1 : k], ' ')
  JOIN grams rest ON rest.lang = c.lang AND rest.phrase = array_to_string(w[k + 1 : ], ' ')
  WHERE k < c.size
), scored AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), inner_pairs AS (
  SELECT lang, unnest([array_to_string(w[1 : 2], ' '), array_to_string(w[2 : 3], ' ')]) AS phrase, a AS longer
  FROM candidates WHERE size = 3
), kept AS (
  SELECT s.* FROM scored s WHERE NOT EXISTS (
    SELECT 1 FROM inner_pairs p WHERE s.size = 2 AND p.lang = s.lang AND p.phrase = s.phrase AND 100 * p.longer >= 50 * s.a
  )
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM kept JOIN total USING (lang)
QUALIFY rank <= 2000
