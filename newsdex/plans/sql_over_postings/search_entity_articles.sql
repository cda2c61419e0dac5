-- Articles carrying the term 'Corralland'.
SELECT article_id, any_value(title_key) AS title_key, any_value(stamp) AS stamp, count(*) AS n_postings
FROM postings WHERE term = 'Corralland' GROUP BY article_id
