FROM (
    SELECT DISTINCT seq, kind, received_at, max(seq) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_seq
    FROM procedure_calls
)
WHERE seq < high_seq
