WITH named AS (
  SELECT ord, replace(replace(regexp_replace(country, '(?s)\(.*\)', ''), '-', ''), ' ', '') AS country,
         CASE WHEN forms IS NULL THEN []::VARCHAR[]
              ELSE list_filter(string_split(replace(replace(replace(lower(forms), ',', ''), '-', ' '), '/', ' '), ' '),
                               lambda x: x <> '' AND x <> 'der' AND x <> 'die') END AS fs
  FROM country_forms WHERE country IS NOT NULL
), pairs AS (
  SELECT unnest(list_append(fs, lower(country))) AS alias, country, ord FROM named
)
-- Aliases claimed by two or more countries, ordered by each country's last claim.
, per AS (SELECT alias, country, max(ord) AS last_ord FROM pairs GROUP BY alias, country)
SELECT alias, list(country ORDER BY last_ord) AS countries, arg_max(country, last_ord) AS winner
FROM per GROUP BY alias HAVING count(*) >= 2
