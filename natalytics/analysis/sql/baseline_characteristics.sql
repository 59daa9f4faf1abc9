WITH described AS (
    SELECT *, (SELECT count(*) FROM risk_factor f WHERE f.csn = d.csn) AS factors,
           (epoch_us(hosp_disch_time) - epoch_us(hosp_admsn_time)) / 3.6e9 AS stay,
           (epoch_us(delivery_time) - epoch_us(hosp_admsn_time)) / 3.6e9 AS labor
    FROM delivery d
),
observed AS (
    SELECT outcome_group,
           unnest(['age', 'gestation', 'recorded_loss', 'risk_factors', 'stay_hours', 'hours_to_delivery']) AS characteristic,
           unnest([age, gestation, recorded_loss::DOUBLE, factors, if(stay >= 0, stay, NULL), if(labor >= 0, labor, NULL)]) AS x
    FROM described
)
SELECT outcome_group, characteristic, count(x) AS present, count(*) - count(x) AS missing, avg(x) AS mean_value,
       stddev_samp(x) AS sd_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
FROM observed GROUP BY outcome_group, characteristic
