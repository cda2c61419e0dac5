-- First valid stamp of each entity term, smallest article then, articles that minute.
WITH p AS (SELECT * FROM postings WHERE origin = 'body' AND label <> 'O' AND CASE WHEN regexp_full_match(coalesce(stamp, ''), '[0-9]{12}') THEN CAST(try_strptime(stamp, '%Y%m%d%H%M') AS DATE) END IS NOT NULL),
f AS (SELECT term, min(stamp) AS first_stamp FROM p GROUP BY term)
SELECT f.term, f.first_stamp, min(p.article_id) AS first_article,
       count(DISTINCT p.article_id) AS n_articles_that_minute
FROM f JOIN p ON p.term = f.term AND p.stamp = f.first_stamp GROUP BY f.term, f.first_stamp
