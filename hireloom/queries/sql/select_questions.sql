-- uses: asked
SELECT question_id, question FROM asked
