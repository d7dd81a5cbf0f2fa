-- uses: graded_run
SELECT bank_id, place AS record_no, question_id, level, answer, feedback
FROM (SELECT *, row_number() OVER (PARTITION BY bank_id ORDER BY record_no) AS place FROM graded_run)
WHERE place <= 1096
