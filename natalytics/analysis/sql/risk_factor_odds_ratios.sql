-- uses: hemorrhage_outcomes
WITH labelled AS (
    SELECT csn, delivery_mode, unnest(['all_cause', 'atonic']) AS outcome, unnest([all_cause = 1, atonic = 1]) AS bled
    FROM hemorrhage_outcomes JOIN delivery_with_mode USING (csn)
),
line AS (SELECT DISTINCT feature, unnest(['all_cause', 'atonic']) AS outcome FROM code_rule WHERE rule_set = 'diagnosis'),
stratum AS (
    SELECT l.feature, outcome, count(d.csn) AS n,
           count(*) FILTER (f.csn IS NOT NULL AND bled) AS a, count(*) FILTER (f.csn IS NOT NULL AND NOT bled) AS b,
           count(*) FILTER (f.csn IS NULL AND bled) AS c, count(*) FILTER (f.csn IS NULL AND NOT bled) AS d
    FROM line l LEFT JOIN labelled d USING (outcome) LEFT JOIN risk_factor f ON f.csn = d.csn AND f.feature = l.feature
    GROUP BY l.feature, outcome, delivery_mode
),
pooled AS (
    SELECT feature, outcome, sum(s.a)::BIGINT AS a, sum(s.b)::BIGINT AS b, sum(s.c)::BIGINT AS c, sum(s.d)::BIGINT AS d,
           sum(s.a * s.d / nullif(n, 0)) / nullif(sum(s.b * s.c / nullif(n, 0)), 0) AS adjusted
    FROM stratum s GROUP BY feature, outcome
),
crude AS (
    SELECT *, if(least(a, b, c, d) = 0, 0.5, 0)::DOUBLE AS h, (a + h) * (d + h) / ((b + h) * (c + h)) AS odds_ratio,
           sqrt(1 / (a + h) + 1 / (b + h) + 1 / (c + h) + 1 / (d + h)) AS s
    FROM pooled
)
SELECT feature, outcome, a AS exposed_cases, b AS exposed_controls, c AS unexposed_cases, d AS unexposed_controls, odds_ratio,
       odds_ratio * exp(-1.96 * s) AS ci_low, odds_ratio * exp(1.96 * s) AS ci_high, adjusted AS adjusted_odds_ratio
FROM crude
