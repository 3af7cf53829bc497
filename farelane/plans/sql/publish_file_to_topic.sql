WITH escaped AS (
  SELECT array_to_string(list_transform(string_split(line || chr(10), ''), lambda c: CASE
    WHEN c IN ('"', '\') THEN '\' || c
    WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn.fr'[unicode(c) - 7]
    WHEN unicode(c) BETWEEN 32 AND 126 THEN c
    WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
    ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
  END), '') AS content
  FROM trip_lines
)
SELECT 'transactions' AS topic, NULL::VARCHAR AS key,
       to_json('"' || content || '"')::VARCHAR AS value
FROM escaped
