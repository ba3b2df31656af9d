SELECT word, count(*) AS count FROM (
  SELECT unnest(list_filter(regexp_split_to_array(text, '[\n ]'), lambda w: w <> '')) AS word FROM documents)
GROUP BY word
