-- Label votes per entity term and the majority label (ties to the smallest label).
WITH p AS (SELECT term, label, count(*) AS n FROM postings WHERE origin = 'body' AND label <> 'O' GROUP BY 1, 2)
SELECT term,
       sum(CASE WHEN label = 'PERSON' THEN n ELSE 0 END) AS n_person,
       sum(CASE WHEN label = 'LOCATION' THEN n ELSE 0 END) AS n_location,
       sum(CASE WHEN label = 'ORGANIZATION' THEN n ELSE 0 END) AS n_organization,
       sum(CASE WHEN label = 'MISC' THEN n ELSE 0 END) AS n_misc,
       sum(CASE WHEN label NOT IN ('PERSON', 'LOCATION', 'ORGANIZATION', 'MISC') THEN n ELSE 0 END) AS n_other,
       arg_min(label, (-n, label)) AS majority
FROM p GROUP BY term
