-- uses: attempts
WITH tried AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY attempt)
              - row_number() OVER (PARTITION BY question_id, succeeded ORDER BY attempt) AS run
    FROM attempts
    WHERE preset = 'instruction' AND level = 0
), worst AS (
    SELECT question_id, count(*) AS longest_streak, min(attempt) AS streak_start
    FROM tried
    WHERE NOT succeeded
    GROUP BY question_id, run
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY count(*) DESC, min(attempt)) = 1
)
SELECT question_id, count(DISTINCT attempt) AS attempts,
       count(DISTINCT attempt) FILTER (succeeded) AS successes, count(*) AS calls,
       longest_streak, streak_start
FROM tried JOIN calls USING (question_id, preset, level, attempt) JOIN worst USING (question_id)
WHERE longest_streak >= 5
GROUP BY ALL
