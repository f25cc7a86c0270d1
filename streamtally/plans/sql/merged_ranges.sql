WITH asked AS (
    SELECT lo::HUGEINT AS lo, hi::HUGEINT AS hi, row_number() OVER (ORDER BY lo, hi) AS i FROM range_requests WHERE hi >= lo
), reached AS (
    SELECT *, max(hi) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM asked
), numbered AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR lo > reach + 1 THEN 1 ELSE 0 END) OVER (ORDER BY i) AS part FROM reached
)
SELECT min(lo)::BIGINT AS lo, max(hi)::BIGINT AS hi, count(*) AS n_requests,
       (sum(hi - lo + 1) - (max(hi) - min(lo) + 1))::DECIMAL(38, 0) AS saved_reads
FROM numbered GROUP BY part
