-- builds on: shortfall_streaks, subscriber_month_variance
SELECT * FROM shortfall_streaks s
WHERE last_month = (
    SELECT max(month_start) FROM subscriber_month_variance v WHERE v.id_beneficiario = s.id_beneficiario
)
