-- Current terms absent from the valid archived lines.
WITH l AS (SELECT regexp_replace(value, '\r$', '') AS line FROM posting_lines),
v AS (SELECT regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 1) AS term FROM l
      WHERE regexp_full_match(line, '(?s)(.*)&&(-?[0-9]+)&&([0-9]{12})')
        AND TRY_CAST(regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 2) AS INTEGER) IS NOT NULL)
SELECT term, count(*) AS n_postings, count(DISTINCT article_id) AS n_articles
FROM postings WHERE term NOT IN (SELECT term FROM v) GROUP BY term
