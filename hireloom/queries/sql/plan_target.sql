-- uses: targets
SELECT bank_id, preset, questions, listed - questions AS rejected, listed = 274 AS as_expected,
       target, 2 * target AS min_calls, 4 * target AS min_pause_s
FROM targets
