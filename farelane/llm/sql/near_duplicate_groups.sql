WITH RECURSIVE texts AS MATERIALIZED (
  SELECT row_number() OVER () AS serial, doc_id,
         translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
         regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
placed AS (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
  SELECT DISTINCT serial, string_agg(word, ' ') OVER ahead AS shingle
  FROM placed
  WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY count(*) OVER ahead = 5 OR place = 1
),
sized AS (
  SELECT serial, doc_id, count(shingle) AS n_shingles
  FROM texts LEFT JOIN shingles USING (serial)
  GROUP BY ALL
),
overlapping AS (
  SELECT a.serial AS own, b.serial AS other, count(*) AS shared
  FROM shingles AS a JOIN shingles AS b USING (shingle)
  GROUP BY ALL
),
links AS (
  SELECT a.doc_id, b.doc_id AS neighbour
  FROM overlapping JOIN sized AS a ON a.serial = own JOIN sized AS b ON b.serial = other
  WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reached(origin, doc_id) AS (
  SELECT doc_id, doc_id FROM sized
  UNION
  SELECT origin, neighbour FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sized LEFT JOIN reached USING (doc_id)
GROUP BY serial, doc_id, n_shingles
