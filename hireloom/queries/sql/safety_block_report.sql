SELECT coalesce(topic, '') AS topic, stage, rating.category AS category,
       count(DISTINCT call_id) AS calls,
       count(DISTINCT call_id) FILTER (finish_reason = 'safety') AS blocked,
       count(DISTINCT question_id) AS questions
FROM (SELECT *, unnest(safety) AS rating FROM model_calls)
LEFT JOIN questions USING (question_id)
WHERE rating.category IS NOT NULL AND rating.probability IN ('medium', 'high')
GROUP BY ALL
