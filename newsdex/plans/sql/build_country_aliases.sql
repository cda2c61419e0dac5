WITH named AS (
  SELECT ord, replace(replace(regexp_replace(country, '(?s)\(.*\)', ''), '-', ''), ' ', '') AS country,
         CASE WHEN forms IS NULL THEN []::VARCHAR[]
              ELSE list_filter(string_split(replace(replace(replace(lower(forms), ',', ''), '-', ' '), '/', ' '), ' '),
                               lambda x: x <> '' AND x <> 'der' AND x <> 'die') END AS fs
  FROM country_forms WHERE country IS NOT NULL
), pairs AS (
  SELECT unnest(list_append(fs, lower(country))) AS alias, country, ord FROM named
)
-- The alias map: the pair from the highest ord wins.
SELECT alias, arg_max(country, ord) AS country FROM pairs GROUP BY alias
