-- uses: requests
SELECT question_id, preset, level, attempt,
       coalesce(max(reply) FILTER (stage = 'answer'), '') AS answer,
       coalesce(max(reply) FILTER (stage = 'feedback'), '') AS feedback,
       coalesce(max(status) FILTER (stage = 'answer'), 'missing') AS answer_status,
       coalesce(max(status) FILTER (stage = 'feedback'), 'missing') AS feedback_status,
       max(called_at) AS completed_at,
       answer <> '' AND feedback <> '' AS succeeded
FROM requests
GROUP BY question_id, preset, level, attempt
