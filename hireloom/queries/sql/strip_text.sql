-- uses: calls
SELECT call_id, trim(text, (FROM whitespace)) AS text FROM calls
