-- uses: instruction_run, capped_run, graded_run
SELECT preset, question_id, level, attempt, instruction, input, output
FROM (FROM instruction_run UNION ALL BY NAME FROM capped_run UNION ALL BY NAME FROM graded_run)
