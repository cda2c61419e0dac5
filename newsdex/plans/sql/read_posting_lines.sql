-- Posting lines parsed into term, title hash and stamp; invalid lines keep only raw.
WITH l AS (
  SELECT value AS raw, regexp_replace(value, '\r$', '') AS line FROM posting_lines
), p AS (
  SELECT raw,
         regexp_full_match(line, '(?s)(.*)&&(-?[0-9]+)&&([0-9]{12})') AS parses,
         regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 1) AS term,
         TRY_CAST(regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 2) AS INTEGER) AS key,
         regexp_extract(line, '(?s)^(.*)&&(-?[0-9]+)&&([0-9]{12})$', 3) AS stamp
  FROM l
)
SELECT raw,
       CASE WHEN parses AND key IS NOT NULL THEN term END AS term,
       CASE WHEN parses AND key IS NOT NULL THEN key END AS title_key,
       CASE WHEN parses AND key IS NOT NULL THEN stamp END AS stamp,
       coalesce(parses AND key IS NOT NULL, false) AS valid
FROM p
