-- uses: attempts
SELECT question_id, preset, level, attempt,
       CASE answer WHEN '' THEN 'answer' ELSE 'feedback' END AS stage,
       CASE answer WHEN '' THEN answer_status ELSE feedback_status END AS reason,
       left(question, CASE preset WHEN 'graded' THEN 30 ELSE 50 END) || '...' AS preview
FROM attempts LEFT JOIN questions USING (question_id)
WHERE NOT succeeded
