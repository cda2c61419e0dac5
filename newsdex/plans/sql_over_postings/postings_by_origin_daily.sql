-- Postings, terms and articles per valid day and origin, with the origin's share of the day.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(coalesce(stamp, ''), '[0-9]{12}')
                          THEN CAST(try_strptime(stamp, '%Y%m%d%H%M') AS DATE) END AS day FROM postings),
g AS (SELECT day, origin, count(*) AS n_postings, count(DISTINCT term) AS n_terms,
             count(DISTINCT article_id) AS n_articles FROM p WHERE day IS NOT NULL GROUP BY day, origin)
SELECT *, n_postings / sum(n_postings) OVER (PARTITION BY day) AS share FROM g
