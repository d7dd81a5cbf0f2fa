-- uses: attempts
SELECT make_timestamp(epoch_us(called_at))::DATE AS day, preset, stage, count(*) AS calls,
       count(*) FILTER (status = 'rate_limited') AS rate_limited,
       count(*) FILTER (status = 'error') AS errors,
       count(*) FILTER (finish_reason = 'max_tokens') AS truncated,
       sum(coalesce(tokens.prompt_tokens, 0))::BIGINT AS prompt_tokens,
       sum(coalesce(tokens.output_tokens, 0))::BIGINT AS output_tokens,
       sum(CASE WHEN succeeded THEN 0
                ELSE coalesce(tokens.prompt_tokens, 0)::BIGINT + coalesce(tokens.output_tokens, 0)
           END)::BIGINT AS wasted_tokens
FROM calls JOIN attempts USING (question_id, preset, level, attempt)
GROUP BY ALL
