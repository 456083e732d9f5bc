-- 64-bit total per sequence, nulls as 0.
SELECT seq_id, CAST(sum(coalesce(value, 0)) AS BIGINT) AS total
FROM int_sequences
GROUP BY seq_id
