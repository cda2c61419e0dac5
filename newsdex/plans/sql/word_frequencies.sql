-- Lower-cased word statistics over title and body tokens. Body delimiters end tokens
-- exactly as segment boundaries do, so they are read as spaces here.
WITH texts AS (
  SELECT article_id, 1 AS is_title, coalesce(title, '') AS text FROM news_articles
  UNION ALL
  SELECT article_id, 0, regexp_replace(replace(body, '/', ''), '[.?!:\n]', ' ', 'g')
  FROM news_articles WHERE body IS NOT NULL
), toks AS (
  SELECT article_id, is_title,
         unnest(regexp_extract_all(text, '[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]')) AS w
  FROM texts
)
SELECT lower(w) AS word, count(*) AS n_tokens, count(DISTINCT article_id) AS n_articles,
       sum(is_title) AS n_title
FROM toks WHERE regexp_matches(lower(w), '[\p{L}\p{N}]') GROUP BY 1
