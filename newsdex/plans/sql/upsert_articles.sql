-- Current version per (title, stamp): latest fetch, ties to the highest article_id.
SELECT arg_max(article_id, (fetched_at, article_id)) AS article_id,
       arg_max(title, (fetched_at, article_id)) AS title,
       arg_max(stamp, (fetched_at, article_id)) AS stamp,
       arg_max(body, (fetched_at, article_id)) AS body,
       max(fetched_at) AS fetched_at, count(*) AS n_versions
FROM news_articles GROUP BY coalesce(title, ''), coalesce(stamp, '')
