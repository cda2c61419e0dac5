-- Title hashes shared by two or more distinct titles (null as '').
WITH t AS (SELECT DISTINCT coalesce(title, '') AS title FROM news_articles),
u AS (SELECT title, flatten(list_transform(list_filter(string_split(title, ''), lambda e: e <> ''), lambda c:
        CASE WHEN unicode(c) > 65535
             THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
             ELSE [unicode(c)] END)) AS u FROM t),
h AS (SELECT title, CASE WHEN len(u) = 0 THEN 0 ELSE list_reduce(list_prepend(0::BIGINT,
        list_transform(u, lambda x: x::BIGINT)), lambda h, x: (h * 31 + x) % 4294967296) END AS h FROM u),
k AS (SELECT title, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER) AS title_key FROM h)
SELECT title_key, count(*) AS n_titles, list_sort(list(title)) AS titles
FROM k GROUP BY title_key HAVING count(*) >= 2
