-- Phrases listed under two or more distinct non-empty labels.
SELECT phrase, list_sort(list(DISTINCT label)) AS labels, count(*) AS n_rows
FROM gazetteer WHERE label IS NOT NULL AND label <> ''
GROUP BY phrase HAVING count(DISTINCT label) >= 2
