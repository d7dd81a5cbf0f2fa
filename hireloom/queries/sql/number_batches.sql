-- uses: graded_run
SELECT question_id, level, record_no, batch_no FROM graded_run
