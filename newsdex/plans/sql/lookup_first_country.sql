WITH named AS (
  SELECT ord, replace(replace(regexp_replace(country, '(?s)\(.*\)', ''), '-', ''), ' ', '') AS country,
         CASE WHEN forms IS NULL THEN []::VARCHAR[]
              ELSE list_filter(string_split(replace(replace(replace(lower(forms), ',', ''), '-', ' '), '/', ' '), ' '),
                               lambda x: x <> '' AND x <> 'der' AND x <> 'die') END AS fs
  FROM country_forms WHERE country IS NOT NULL
), pairs AS (
  SELECT unnest(list_append(fs, lower(country))) AS alias, country, ord FROM named
)
-- Each distinct lower-cased tagger word against the first alias pair in file order.
, firsts AS (SELECT alias, arg_min(country, ord) AS country FROM pairs GROUP BY alias),
keys AS (SELECT DISTINCT lower(word) AS key FROM tagged_tokens)
SELECT k.key, CASE WHEN k.key = '' THEN '' ELSE f.country END AS country
FROM keys k LEFT JOIN firsts f ON k.key = f.alias
