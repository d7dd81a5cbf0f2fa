-- uses: instruction_run
SELECT question_id, attempt, instruction, input, output FROM instruction_run
