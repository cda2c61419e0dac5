-- Row checks: stamp as a zone-free minute, lateness and the first failing reason.
WITH t AS (
  SELECT article_id, fetched_at, title, body,
         CASE WHEN regexp_full_match(coalesce(stamp, ''), '[0-9]{12}')
              THEN try_strptime(stamp, '%Y%m%d%H%M') END AS stamp_time
  FROM news_articles
)
SELECT article_id, stamp_time,
       CASE WHEN stamp_time IS NULL THEN NULL ELSE fetched_at > stamp_time + INTERVAL 24 HOUR END AS is_late,
       CASE WHEN title IS NULL OR regexp_full_match(title, '[ \t\r\n]*') THEN 'no_title'
            WHEN stamp_time IS NULL THEN 'bad_stamp'
            WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'no_body' END AS reason
FROM t
