-- uses: predelivery_doses
WITH dosed AS (
    SELECT delivery_mode, recorded_loss, round(ifnull(oxytocin_total, 0)::DECIMAL(30, 10), 4) AS dose
    FROM delivery_with_mode LEFT JOIN predelivery_doses USING (csn)
    WHERE delivery_time IS NOT NULL AND recorded_loss IS NOT NULL
),
band AS (
    SELECT delivery_mode, (dose > 0)::INT + (dose > 2)::INT + (dose > 5)::INT + (dose > 10)::INT AS dose_band,
           count(*) AS deliveries, count(*) FILTER (recorded_loss >= 1000) AS cases, cases / deliveries AS rate,
           avg(recorded_loss)::DOUBLE AS mean_loss
    FROM dosed GROUP BY delivery_mode, dose_band
)
SELECT b.*, b.rate / nullif(zero.rate, 0) AS risk_ratio
FROM band b LEFT JOIN band zero ON zero.delivery_mode = b.delivery_mode AND zero.dose_band = 0
