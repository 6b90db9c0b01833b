-- builds on: subscriber_month_variance, subscriber_plants, plant_energy_balance
WITH claims AS (
    SELECT id_beneficiario, month_start, id_tbl_usina, (fee * 100)::HUGEINT AS cents,
           greatest(generated_kwh, 0) AS weight, count(*) OVER fee_month AS plants,
           sum(weight) OVER fee_month AS weights,
           row_number() OVER (fee_month ORDER BY weight DESC, id_tbl_usina) AS place,
           CASE WHEN weights = 0 THEN cents // plants ELSE cents * weight // weights END AS cut
    FROM subscriber_month_variance
    LEFT JOIN (SELECT DISTINCT id_beneficiario, id_tbl_usina FROM subscriber_plants) USING (id_beneficiario)
    LEFT JOIN plant_energy_balance USING (id_tbl_usina, month_start)
    WHERE fee IS NOT NULL
    WINDOW fee_month AS (PARTITION BY id_beneficiario, month_start)
)
SELECT id_tbl_usina, month_start, count(*) AS subscribers, (sum(part)::BIGINT * 0.01)::DECIMAL(28, 2) AS revenue,
       (sum(CASE WHEN plants > 1 THEN part ELSE 0 END)::BIGINT * 0.01)::DECIMAL(28, 2) AS shared_revenue
FROM (
    SELECT *, cut + (place = 1)::INT * (cents - sum(cut) OVER (PARTITION BY id_beneficiario, month_start)) AS part
    FROM claims
)
GROUP BY ALL
