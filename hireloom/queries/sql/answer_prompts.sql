-- uses: asked
SELECT question_id, preset, level,
       unnest(CASE preset WHEN 'instruction' THEN [1, 2, 3, 4, 5] ELSE [1] END) AS sample_no,
       replace(template, '{question}', question) AS prompt, temperature, max_tokens
FROM asked JOIN prompt_templates ON stage = 'answer'
