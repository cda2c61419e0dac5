-- Archived valid lines and current postings merged into one index by term.
WITH l AS (SELECT regexp_replace(value, '\r$', '') AS line FROM posting_lines),
v AS (SELECT regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 1) AS term,
             TRY_CAST(regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 2) AS INTEGER) AS title_key,
             regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 3) AS stamp
      FROM l WHERE regexp_full_match(line, '(?s)(.*)&&(-?[0-9]+)&&([0-9]{12})')),
e AS (SELECT term, title_key, stamp, 1 AS a, 0 AS k FROM v WHERE title_key IS NOT NULL
      UNION ALL SELECT term, title_key, stamp, 0, 1 FROM postings),
pairs AS (SELECT term, title_key, stamp, count(*) AS c, max(a) AS a, max(k) AS k
          FROM e GROUP BY term, title_key, stamp)
SELECT term, list({'title_key': title_key, 'stamp': stamp} ORDER BY title_key, stamp NULLS FIRST) AS entries,
       count(*) AS n_entries, sum(c) AS n_postings, max(a) = 1 AS in_archive, max(k) = 1 AS in_crawl
FROM pairs GROUP BY term
