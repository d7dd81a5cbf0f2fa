-- uses: resume_prompts
SELECT doc_id, prompt, coalesce(starts_with(reply, prompt), false) AS echoed,
       CASE WHEN echoed THEN substring(reply, length(prompt) + 1) ELSE reply END AS completion
FROM resume_prompts
LEFT JOIN (
    FROM resume_replies
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY replied_at DESC, reply_id DESC) = 1
) USING (doc_id)
