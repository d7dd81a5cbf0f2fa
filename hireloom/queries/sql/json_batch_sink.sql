-- uses: graded_run
SELECT question, answer, feedback, level, batch_no FROM graded_run
