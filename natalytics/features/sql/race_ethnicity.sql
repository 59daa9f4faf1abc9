WITH race_group(label, codes) AS (
    VALUES ('White', [1]), ('Black', [2]), ('American Indian', [3]), ('Asian', [4, 9, 10, 11, 12, 13, 14, 19]),
           ('Native Hawaiian', [5, 15, 16, 17, 18, 20])
)
SELECT pat_id, CASE WHEN count(label) > 1 THEN 'Multiple' ELSE max(label) END AS race,
       CASE WHEN ethnic_group_c = 1 THEN 'Not Hispanic' WHEN ethnic_group_c IN (2, 5, 6, 7, 8) THEN 'Hispanic' END AS ethnicity
FROM patient LEFT JOIN race_group ON list_has_any(patient_race_c, codes)
WHERE pat_id IN (SELECT pat_id FROM delivery)
GROUP BY pat_id, ethnic_group_c
