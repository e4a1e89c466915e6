WITH judged AS {{judged_responses}}
SELECT response_id, run_ts, request_seq, neighborhood, included_type, error, reason,
       EXISTS (
           FROM judged AS retry
           WHERE retry.reason IS NULL
             AND retry.run_ts = failed.run_ts AND retry.request_seq = failed.request_seq
       ) AS recovered
FROM judged AS failed
WHERE reason IS NOT NULL
