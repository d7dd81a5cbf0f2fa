-- uses: resume_prompts
SELECT doc_id, prompt FROM resume_prompts
