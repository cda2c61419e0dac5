-- Lemma per distinct token position: smallest lexicon lemma, else the word itself.
WITH pos AS (SELECT article_id, part, seg_no, tok_no, min(word) AS word FROM tagged_tokens
             GROUP BY article_id, part, seg_no, tok_no),
lex AS (SELECT lower(form) AS f, min(lemma) AS lemma FROM word_lexicon WHERE lemma IS NOT NULL GROUP BY 1)
SELECT p.article_id, p.part, p.seg_no, p.tok_no, p.word, coalesce(lex.lemma, p.word) AS lemma
FROM pos p LEFT JOIN lex ON lower(p.word) = lex.f
