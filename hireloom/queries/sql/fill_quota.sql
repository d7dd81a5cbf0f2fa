-- uses: successes
WITH RECURSIVE played AS (
    SELECT question_id, 0 AS rounds, 0 AS attempts, []::BIGINT[] AS kept_attempts,
           (SELECT coalesce(list(attempt ORDER BY attempt), []) FROM successes s
            WHERE s.question_id = asked.question_id AND preset = 'instruction' AND level = 0) AS good
    FROM asked
    UNION ALL
    SELECT question_id, rounds + 1, (attempts + 5 - len(kept_attempts))::INT,
           [n FOR n IN good IF n BETWEEN 1 AND attempts + 5 - len(kept_attempts)], good
    FROM played
    WHERE rounds < 10 AND len(kept_attempts) < 5
)
SELECT question_id, rounds, attempts, len(kept_attempts)::INT AS records,
       (5 - len(kept_attempts))::INT AS shortfall, kept_attempts
FROM played
WHERE rounds = 10 OR len(kept_attempts) = 5
