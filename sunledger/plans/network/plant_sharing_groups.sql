-- builds on: subscriber_plants
WITH RECURSIVE ties AS MATERIALIZED (
    SELECT DISTINCT a.id_tbl_usina AS plant, b.id_tbl_usina AS neighbour
    FROM subscriber_plants a JOIN subscriber_plants b USING (id_beneficiario)
), reached(origin, plant) AS (
    SELECT id_tbl_usina, id_tbl_usina FROM plants
    UNION
    SELECT origin, neighbour FROM reached JOIN ties USING (plant)
), members AS (
    SELECT origin AS id_tbl_usina, min(plant) AS group_id, count(*) AS group_plants FROM reached GROUP BY origin
)
SELECT members.*, group_subscribers
FROM members
JOIN (
    SELECT group_id, count(DISTINCT id_beneficiario) AS group_subscribers
    FROM members LEFT JOIN subscriber_plants USING (id_tbl_usina)
    GROUP BY group_id
) USING (group_id)
