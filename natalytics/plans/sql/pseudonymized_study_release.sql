-- uses: delivery_cohort race_ethnicity
WITH masked AS (
    SELECT *, (floor(pat_age / 5) * 5)::INT AS band,
           to_days((1 + ('0x' || left(sha256('release-1:shift:' || pat_id), 8))::BIGINT % 365)::INT) AS shift
    FROM delivery_cohort JOIN race_ethnicity USING (pat_id)
),
sized AS (
    SELECT *, count(DISTINCT pat_id) OVER (PARTITION BY band, race, ethnicity, insurance) < 11 AS rare FROM masked
)
SELECT sha256('release-1:csn:' || csn) AS delivery_token, sha256('release-1:pat:' || pat_id) AS patient_token,
       delivery_time - shift AS delivery_time, hosp_admsn_time - shift AS hosp_admsn_time,
       hosp_disch_time - shift AS hosp_disch_time, if(rare, NULL, band) AS age_band, if(rare, NULL, race) AS race,
       if(rare, NULL, ethnicity) AS ethnicity, if(rare, NULL, insurance) AS insurance, rare::INT AS suppressed,
       ob_del_blood_loss
FROM sized
