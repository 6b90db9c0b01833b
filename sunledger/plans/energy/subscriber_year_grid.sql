-- builds on: subscriber_month_variance
SELECT id_beneficiario, ano, kwh[1] AS kwh_01, kwh[2] AS kwh_02, kwh[3] AS kwh_03, kwh[4] AS kwh_04, kwh[5] AS kwh_05,
       kwh[6] AS kwh_06, kwh[7] AS kwh_07, kwh[8] AS kwh_08, kwh[9] AS kwh_09, kwh[10] AS kwh_10, kwh[11] AS kwh_11,
       kwh[12] AS kwh_12, variance_semester_1, variance_semester_2
FROM (
    SELECT id_beneficiario, year(month_start)::INT AS ano,
           map_from_entries(list((month(month_start), received_kwh))) AS kwh,
           (sum(variance_kwh) FILTER (month(month_start) <= 6))::BIGINT AS variance_semester_1,
           (sum(variance_kwh) FILTER (month(month_start) >= 7))::BIGINT AS variance_semester_2
    FROM subscriber_month_variance
    GROUP BY id_beneficiario, ano
)
