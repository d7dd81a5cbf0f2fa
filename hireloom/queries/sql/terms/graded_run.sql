-- uses: successes
SELECT *, (record_no + 199) // 200 AS batch_no
FROM (
    SELECT *, row_number() OVER (ORDER BY question_id, level) AS record_no
    FROM successes
    WHERE preset = 'graded' AND level BETWEEN 1 AND 4 AND attempt = 1
)
