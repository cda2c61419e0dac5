-- Per archived article (title_key, stamp), its sorted distinct terms.
WITH l AS (SELECT regexp_replace(value, '\r$', '') AS line FROM posting_lines),
p AS (SELECT regexp_full_match(line, '(?s)(.*)&&(-?[0-9]+)&&([0-9]{12})') AS parses,
             regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 1) AS term,
             TRY_CAST(regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 2) AS INTEGER) AS title_key,
             regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 3) AS stamp FROM l),
v AS (SELECT term, title_key, stamp FROM p WHERE parses AND title_key IS NOT NULL)
SELECT title_key, stamp, list_sort(list(DISTINCT term)) AS terms, count(DISTINCT term) AS n_terms,
       count(*) AS n_postings
FROM v GROUP BY title_key, stamp
