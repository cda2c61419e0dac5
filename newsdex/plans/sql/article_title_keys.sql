-- Java String.hashCode of each title over UTF-16 code units (null title as '').
WITH units AS (
  SELECT article_id,
         flatten(list_transform(list_filter(string_split(coalesce(title, ''), ''), lambda e: e <> ''), lambda c:
           CASE WHEN unicode(c) > 65535
                THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                ELSE [unicode(c)] END)) AS u
  FROM news_articles
), folded AS (
  SELECT article_id,
         CASE WHEN len(u) = 0 THEN 0
              ELSE list_reduce(list_prepend(0::BIGINT, list_transform(u, lambda x: x::BIGINT)),
                               lambda h, x: (h * 31 + x) % 4294967296) END AS h
  FROM units
)
SELECT article_id, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER) AS title_key
FROM folded
