-- builds on: corrected_readings
SELECT * EXCLUDE (edp_total_kwh) FROM corrected_readings
