-- uses: requests
WITH shapes AS (
    SELECT preset, level, stage, length(reply) AS chars,
           greatest(1, len(regexp_extract_all(reply || ' ', '[.!?][' || (FROM whitespace) || ']')))
               AS sentences
    FROM requests
    WHERE reply <> ''
)
SELECT preset, level, stage, count(chars) AS replies,
       count(*) FILTER (chars > max_chars) AS too_long,
       count(*) FILTER (sentences < min_sentences) AS too_few_sentences,
       count(*) FILTER (sentences > max_sentences) AS too_many_sentences,
       max(chars)::INT AS longest
FROM prompt_templates LEFT JOIN shapes USING (preset, level, stage)
WHERE stage IN ('answer', 'feedback')
GROUP BY template_id, preset, level, stage
