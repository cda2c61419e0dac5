-- Rows with equal title, stamp and body (nulls equal), groups of two or more.
SELECT arg_min(article_id, (fetched_at, article_id)) AS first_article_id, count(*) AS n_rows,
       list_sort(list(article_id)) AS article_ids, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched
FROM news_articles GROUP BY title, stamp, body HAVING count(*) >= 2
