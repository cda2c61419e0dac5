-- Distribution of postings per article; median at 1-based position ceil(n/2).
WITH c AS (SELECT article_id, count(*) AS c FROM postings GROUP BY article_id),
o AS (SELECT c, row_number() OVER (ORDER BY c) AS pos, count(*) OVER () AS n FROM c)
SELECT count(*) AS n_articles, sum(c) AS n_postings, min(c) AS min_postings,
       (SELECT c FROM o WHERE pos = ceil(n / 2.0)) AS median_postings,
       avg(c) AS mean_postings, max(c) AS max_postings, max(c) / sum(c) AS top_share
FROM c
