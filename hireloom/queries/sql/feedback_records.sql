-- uses: graded_run
SELECT question_id, question AS "질문", answer AS "사용자 답변", feedback AS "피드백",
       level AS "답변 수준"
FROM graded_run
