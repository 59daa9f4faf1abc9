-- uses: delivery_cohort race_ethnicity
WITH labelled AS (
    SELECT ifnull(strftime(d.delivery_time, '%Y-%m'), 'unknown') AS by_month, delivery_mode AS by_mode,
           ifnull(insurance, 'unknown') AS by_insurance, ifnull(race, 'unknown') AS by_race, recorded_loss
    FROM delivery_with_mode d JOIN delivery_cohort USING (csn, pat_id) JOIN race_ethnicity USING (pat_id)
)
SELECT ifnull(by_month, 'all') AS delivery_month, ifnull(by_mode, 'all') AS delivery_mode,
       ifnull(by_insurance, 'all') AS insurance, ifnull(by_race, 'all') AS race, count(*) AS deliveries,
       count(recorded_loss) AS measured, count(*) FILTER (recorded_loss >= 1000) AS cases,
       cases / nullif(measured, 0) AS rate, avg(recorded_loss)::DOUBLE AS mean_loss
FROM labelled GROUP BY CUBE (by_month, by_mode, by_insurance, by_race)
HAVING count(*) > 0
