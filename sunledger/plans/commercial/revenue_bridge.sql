-- builds on: partner_months
WITH billed AS (
    SELECT id_parceiros, id_beneficiario, month_start, fee,
           month_start = min(month_start) OVER (PARTITION BY id_beneficiario) AS is_first
    FROM partner_months
    WHERE fee IS NOT NULL
)
SELECT id_parceiros, month_start, coalesce(COLUMNS('_fees$'), 0)::DECIMAL(28, 2)
FROM (
    SELECT id_parceiros, month_start, sum(o.fee) AS opening_fees, sum(n.fee) FILTER (n.is_first) AS new_fees,
           sum(n.fee) FILTER (o.fee IS NULL AND NOT n.is_first) AS returning_fees,
           sum(n.fee - o.fee) FILTER (n.fee > o.fee) AS raised_fees,
           sum(n.fee - o.fee) FILTER (n.fee < o.fee) AS lowered_fees,
           -sum(o.fee) FILTER (n.fee IS NULL) AS lapsed_fees, sum(n.fee) AS closing_fees
    FROM billed n
    FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM billed) o
        USING (id_parceiros, id_beneficiario, month_start)
    WHERE month_start <= DATE '2025-12-01'
    GROUP BY ALL
)
