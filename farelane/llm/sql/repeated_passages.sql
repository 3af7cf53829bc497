WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS serial, doc_id,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
placed AS (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
  SELECT serial, place, string_agg(word, ' ') OVER ahead AS run
  FROM placed
  WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
  QUALIFY count(*) OVER ahead = 35
),
covered AS (
  SELECT DISTINCT serial, unnest(range(place, place + 35)) AS place
  FROM runs
  WHERE run IN (SELECT run FROM runs GROUP BY run HAVING count(*) > 1)
),
kept AS (
  SELECT serial, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
  FROM placed ANTI JOIN covered USING (serial, place)
  GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (serial)
