-- builds on: plant_energy_balance
SELECT id_tbl_usina, month_start, generated_kwh, credited_kwh, credited_kwh > generated_kwh AS over_credited
FROM plant_energy_balance
