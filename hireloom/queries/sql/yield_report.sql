-- uses: targets, instruction_run, graded_run
WITH made AS (
    SELECT bank_id, preset, count(*) AS made FROM instruction_run GROUP BY ALL
    UNION ALL
    SELECT bank_id, preset, count(*) FROM graded_run GROUP BY ALL
    UNION ALL
    SELECT bank_id, preset, least(1000, count(*)) FROM successes
    WHERE preset = 'capped' AND level = 0 AND attempt = 1
    GROUP BY ALL
)
SELECT bank_id, preset, target, coalesce(made, 0) AS records,
       target - records AS shortfall, shortfall > 0 AS is_short
FROM targets LEFT JOIN made USING (bank_id, preset)
