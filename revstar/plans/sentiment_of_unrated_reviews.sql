-- Naive Bayes on word counts: learned from rated reviews, applied to unrated ones.
, texts AS (
    SELECT row_number() OVER () AS id, category, review_id, overall_rating,
           CASE WHEN overall_rating >= 4 THEN 'positive' WHEN overall_rating <= 2 THEN 'negative' ELSE 'neutral' END AS label,
           regexp_extract_all(lower(review_text), '[\p{L}\p{Nd}]+') AS words
    FROM reviews_raw
    WHERE category IN ('subscription_boxes', 'gift_cards', 'digital_music') AND review_text IS NOT NULL
),
labels AS (
    SELECT label, ln(count(*) / sum(count(*)) OVER ()) AS prior, sum(len(words)) AS total
    FROM texts WHERE overall_rating IS NOT NULL GROUP BY label
),
seen AS (SELECT label, unnest(words) AS word FROM texts WHERE overall_rating IS NOT NULL),
vocabulary AS (SELECT DISTINCT word FROM seen),
counts AS (SELECT label, word, count(*) AS n FROM seen GROUP BY ALL),
asked AS (SELECT id, unnest(words) AS word FROM texts WHERE overall_rating IS NULL),
evidence AS (
    SELECT id, l.label, sum(ln((coalesce(n, 0) + 1) / (total + (SELECT count(*) FROM vocabulary)))) AS weight
    FROM asked JOIN vocabulary USING (word) CROSS JOIN labels l
    LEFT JOIN counts c ON c.word = asked.word AND c.label = l.label
    GROUP BY ALL
),
weights AS (
    SELECT t.id, category, review_id, l.label, prior + coalesce(weight, 0) AS weight
    FROM texts t CROSS JOIN labels l LEFT JOIN evidence e ON e.id = t.id AND e.label = l.label
    WHERE overall_rating IS NULL
),
compared AS (SELECT *, max(weight) OVER (PARTITION BY id) AS best FROM weights)
SELECT category, review_id, min(label) FILTER (WHERE weight >= best - 1e-9) AS sentiment,
       1 / sum(exp(weight - best)) AS probability
FROM compared GROUP BY id, category, review_id
