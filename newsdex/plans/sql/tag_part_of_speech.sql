-- Part of speech per distinct token position: smallest lexicon pos, X when unknown.
WITH pos AS (SELECT article_id, part, seg_no, tok_no, min(word) AS word FROM tagged_tokens
             GROUP BY article_id, part, seg_no, tok_no),
lex AS (SELECT lower(form) AS f, min(pos) AS pos FROM word_lexicon WHERE pos IS NOT NULL GROUP BY 1)
SELECT p.article_id, p.part, p.seg_no, p.tok_no, p.word, coalesce(lex.pos, 'X') AS pos
FROM pos p LEFT JOIN lex ON lower(p.word) = lex.f
