-- uses: asked, requests
SELECT question_id, preset, level, attempt, prompt,
       coalesce(reply, '') AS text, coalesce(status, 'missing') AS status,
       coalesce(made, 0)::INT AS calls
FROM (
    SELECT question_id, preset, level, stage, replace(template, '{question}', question) AS prompt,
           unnest(range(1, CASE preset WHEN 'instruction' THEN 6 ELSE 2 END)) AS attempt
    FROM asked JOIN prompt_templates ON stage = 'answer'
)
LEFT JOIN requests USING (question_id, preset, level, attempt, stage)
