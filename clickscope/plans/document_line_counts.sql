SELECT line, count(*) AS occurrences FROM (
  SELECT unnest(string_split(regexp_replace(text, '\n$', ''), chr(10))) AS line FROM documents WHERE text <> '')
GROUP BY line
