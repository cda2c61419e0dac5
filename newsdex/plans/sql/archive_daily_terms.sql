-- Daily counts of valid archived postings, distinct terms and articles.
WITH l AS (SELECT regexp_replace(value, '\r$', '') AS line FROM posting_lines),
p AS (SELECT regexp_full_match(line, '(?s)(.*)&&(-?[0-9]+)&&([0-9]{12})') AS parses,
             regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 1) AS term,
             TRY_CAST(regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 2) AS INTEGER) AS title_key,
             regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 3) AS stamp FROM l),
v AS (SELECT term, title_key, stamp FROM p WHERE parses AND title_key IS NOT NULL)
, d AS (SELECT *, CAST(try_strptime(stamp, '%Y%m%d%H%M') AS DATE) AS day FROM v)
SELECT day, count(*) AS n_postings, count(DISTINCT term) AS n_terms,
       count(DISTINCT (title_key, stamp)) AS n_articles
FROM d WHERE day IS NOT NULL GROUP BY day
