SELECT table_name, lower(column_name) AS column_name, row_count, row_count - filled AS null_count
FROM (
    SELECT 'beneficiaries' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM beneficiaries
    UNION ALL BY NAME SELECT 'readings' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM readings
    UNION ALL BY NAME SELECT 'plans' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM plans
    UNION ALL BY NAME SELECT 'plan_history' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM plan_history
    UNION ALL BY NAME SELECT 'plant_links' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM plant_links
    UNION ALL BY NAME SELECT 'plants' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM plants
    UNION ALL BY NAME SELECT 'partners' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM partners
    UNION ALL BY NAME SELECT 'tariffs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM tariffs
    UNION ALL BY NAME SELECT 'generation' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM generation
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
