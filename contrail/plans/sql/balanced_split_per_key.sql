-- Smallest cut k (1 <= k < n) whose prefix sum equals the rest, per sequence.
WITH s AS (
  SELECT seq_id,
         row_number() OVER w AS k,
         sum(coalesce(value, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ps,
         sum(coalesce(value, 0)) OVER (PARTITION BY seq_id) AS total,
         count(*) OVER (PARTITION BY seq_id) AS n
  FROM int_sequences
  WINDOW w AS (PARTITION BY seq_id ORDER BY pos, coalesce(value, 0))
)
SELECT seq_id, CAST(max(n) AS BIGINT) AS n,
       min(k) FILTER (WHERE k < n AND ps * 2 = total) IS NOT NULL AS can_split,
       CAST(min(k) FILTER (WHERE k < n AND ps * 2 = total) AS INTEGER) AS split_after
FROM s
GROUP BY seq_id
