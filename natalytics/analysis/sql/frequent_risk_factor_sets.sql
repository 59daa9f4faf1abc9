WITH RECURSIVE measured AS (SELECT csn, (recorded_loss >= 1000)::INT AS bled FROM delivery WHERE recorded_loss IS NOT NULL),
factors AS MATERIALIZED (SELECT * FROM risk_factor JOIN measured USING (csn)),
subset AS (
    SELECT csn, bled, feature AS factor_set, 1 AS set_size, feature AS last_member, count(*) OVER (PARTITION BY feature) AS n
    FROM factors
    UNION ALL
    SELECT s.csn, s.bled, factor_set || ';' || feature, set_size + 1, feature, count(*) OVER (PARTITION BY factor_set, feature)
    FROM subset s JOIN factors f ON f.csn = s.csn AND feature > last_member
    WHERE n >= 5
)
SELECT factor_set, set_size, count(*) AS deliveries, sum(bled)::BIGINT AS cases, avg(bled) AS rate,
       rate / (SELECT nullif(avg(bled), 0) FROM measured) AS lift
FROM subset GROUP BY factor_set, set_size
HAVING count(*) >= 5 AND count(*) * 200 >= (SELECT count(*) FROM measured)
