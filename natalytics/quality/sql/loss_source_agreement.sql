-- uses: hemorrhage_outcomes
WITH compared AS (
    SELECT delivery_mode, (charted_loss - d.recorded_loss)::DOUBLE AS gap,
           (charted_loss >= 1000)::INT AS by_chart, (d.recorded_loss >= 1000)::INT AS by_record
    FROM delivery_with_mode d JOIN hemorrhage_outcomes USING (csn) WHERE gap IS NOT NULL
)
SELECT delivery_mode, count(*) AS deliveries, avg(gap) AS bias_ml,
       avg(gap) - 1.96 * stddev_samp(gap) AS low_ml, avg(gap) + 1.96 * stddev_samp(gap) AS high_ml,
       count(*) FILTER (by_chart + by_record = 2) AS both_cases, count(*) FILTER (by_chart > by_record) AS charted_only,
       count(*) FILTER (by_chart < by_record) AS recorded_only, count(*) FILTER (by_chart + by_record = 0) AS neither,
       1 - avg(abs(by_chart - by_record))
           / nullif(avg(by_chart) * avg(1 - by_record) + avg(1 - by_chart) * avg(by_record), 0) AS kappa
FROM compared GROUP BY delivery_mode
