-- uses: graded_run
SELECT question_id, level, instruction, input, output FROM graded_run
