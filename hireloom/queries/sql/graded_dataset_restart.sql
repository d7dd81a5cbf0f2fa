-- uses: graded_run
SELECT batch_no, count(*) AS records,
       arg_min(question, record_no) AS first_question,
       arg_max(question, record_no) AS last_question,
       sum(level)::BIGINT AS level_sum,
       sum(length(answer))::BIGINT AS answer_chars,
       sum(length(feedback))::BIGINT AS feedback_chars
FROM graded_run
GROUP BY batch_no
