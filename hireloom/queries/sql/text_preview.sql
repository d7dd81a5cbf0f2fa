SELECT question_id, left(question, 30) || '...' AS preview_30,
       left(question, 50) || '...' AS preview_50, left(question, 100) || '...' AS preview_100
FROM questions
