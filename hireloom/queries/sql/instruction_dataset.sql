-- uses: instruction_run
SELECT question_id, sample_no, attempt, instruction, input, output FROM instruction_run
