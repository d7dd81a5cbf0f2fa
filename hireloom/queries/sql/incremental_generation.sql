-- uses: graded_run
SELECT question_id, level, question, answer, feedback FROM graded_run
