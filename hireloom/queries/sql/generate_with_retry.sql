-- uses: requests
SELECT question_id, preset, level, attempt, stage, reply AS text, status, made::INT AS calls,
       (CASE preset WHEN 'instruction' THEN [0, 4, 10, 18] ELSE [0, 2, 6, 14] END)
           [made + (status = 'rate_limited')::INT] AS wait_s
FROM requests
