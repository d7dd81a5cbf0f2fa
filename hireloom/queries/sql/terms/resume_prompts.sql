-- uses: pdf_files
SELECT doc_id,
       replace((SELECT template FROM prompt_templates WHERE preset = 'resume'),
               '{text}', replace(body, chr(12), chr(10))) AS prompt
FROM pdf_files
WHERE body IS NOT NULL
