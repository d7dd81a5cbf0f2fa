-- uses: graded_run
SELECT question_id, level, record_no, batch_no, question, answer, feedback FROM graded_run
