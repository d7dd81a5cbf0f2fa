-- uses: attempts
SELECT question_id, preset, level, attempt, answer, feedback FROM attempts WHERE succeeded
