-- uses: asked
SELECT *,
       CASE preset WHEN 'instruction' THEN 5 * questions
                   WHEN 'capped' THEN least(1000, questions)
                   ELSE 4 * questions END AS target
FROM (
    SELECT q.bank_id, count(a.question_id) AS questions, count(*) AS listed,
           unnest(['instruction', 'capped', 'graded']) AS preset
    FROM questions q LEFT JOIN asked a ON a.question_id = q.question_id
    GROUP BY q.bank_id
)
