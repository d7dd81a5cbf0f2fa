-- uses: asked, requests
SELECT question_id, preset, level, attempt,
       list_reduce(
           [replace(part, '{answer}', reply) FOR part IN string_split(template, '{question}')],
           lambda done, part: done || question || part) AS prompt,
       temperature, max_tokens
FROM requests
JOIN asked USING (question_id)
JOIN prompt_templates USING (preset, level)
WHERE requests.stage = 'answer' AND reply <> '' AND prompt_templates.stage = 'feedback'
