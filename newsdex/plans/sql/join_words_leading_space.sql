-- Each tagger segment as its words, each preceded by one space; one word for each token.
WITH d AS (SELECT article_id, part, seg_no, tok_no, min(word) AS word FROM tagged_tokens GROUP BY ALL)
SELECT article_id, part, seg_no, string_agg(' ' || word, '' ORDER BY tok_no) AS text
FROM d GROUP BY article_id, part, seg_no
