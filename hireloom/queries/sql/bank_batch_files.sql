-- uses: graded_run
SELECT bank_id, 'feedback_data_batch_' || (earlier // 200 + 1) || '.json' AS file_name,
       (earlier % 200 + 1)::INT AS position, question, answer, feedback, level
FROM (SELECT *, row_number() OVER (PARTITION BY bank_id ORDER BY record_no) - 1 AS earlier FROM graded_run)
