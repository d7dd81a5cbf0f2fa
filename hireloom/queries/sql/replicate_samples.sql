-- uses: asked
SELECT question_id, question, unnest([1, 2, 3, 4, 5]) AS sample_no FROM asked
