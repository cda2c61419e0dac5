-- Articles whose body is missing or empty, with their titles.
SELECT article_id, title FROM news_articles WHERE coalesce(body, '') = ''
