-- uses: successes
SELECT *, row_number() OVER (ORDER BY question_id) AS record_no
FROM successes
WHERE preset = 'capped' AND level = 0 AND attempt = 1
QUALIFY record_no <= 1000
