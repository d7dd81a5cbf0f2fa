-- uses: whitespace
SELECT * FROM questions WHERE trim(question, (FROM whitespace)) <> ''
