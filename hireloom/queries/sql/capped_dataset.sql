-- uses: capped_run
SELECT question_id, record_no, question, answer, feedback FROM capped_run
