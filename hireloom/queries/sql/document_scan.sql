-- uses: pdf_files
SELECT path, octet_length(content) AS size_bytes, sha256(content) AS digest,
       body IS NOT NULL AS readable
FROM pdf_files
WHERE size_bytes > 0
