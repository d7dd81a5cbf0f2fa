-- uses: asked
SELECT question_id, level, replace(template, '{question}', question) AS prompt, temperature
FROM asked JOIN prompt_templates ON stage = 'answer' AND preset = 'graded'
