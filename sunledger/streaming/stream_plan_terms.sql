-- builds on: latest_plan_per_month
SELECT * FROM latest_plan_per_month
