-- Distinct people, places, organisations and countries per article.
SELECT article_id, any_value(title_key) AS title_key, any_value(stamp) AS stamp,
       coalesce(list_sort(list(DISTINCT term) FILTER (WHERE origin = 'body' AND label = 'PERSON')), []) AS persons,
       coalesce(list_sort(list(DISTINCT term) FILTER (WHERE origin = 'body' AND label = 'LOCATION')), []) AS places,
       coalesce(list_sort(list(DISTINCT term) FILTER (WHERE origin = 'body' AND label = 'ORGANIZATION')), []) AS orgs,
       coalesce(list_sort(list(DISTINCT term) FILTER (WHERE origin = 'country')), []) AS countries
FROM postings GROUP BY article_id
