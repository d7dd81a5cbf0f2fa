-- uses: attempts, asked
SELECT *,
       '아래 질문과 답변을 읽고, 잘한 점과 고칠 점을 답변의 수준에 맞게 짚는 피드백을 '
           || '정중한 말투로 500자 안에 써 주십시오.' AS instruction,
       '질문: ' || question || chr(10) || '답변: ' || answer AS input,
       feedback AS output
FROM attempts JOIN asked USING (question_id)
WHERE succeeded
