-- uses: successes
SELECT *, (row_number() OVER (PARTITION BY question_id ORDER BY attempt))::INT AS sample_no
FROM successes
WHERE preset = 'instruction' AND level = 0
QUALIFY sample_no <= 5
