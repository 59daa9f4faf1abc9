WITH scored AS (
    SELECT recorded_loss >= 1000 AS bled, (SELECT count(*) FROM risk_factor f WHERE f.csn = d.csn)::INT AS points
    FROM delivery d WHERE recorded_loss IS NOT NULL
),
tally AS (SELECT points, bled, count(*) AS n FROM scored GROUP BY points, bled),
contest AS (
    SELECT sum(a.n * b.n * (sign(a.points - b.points) + 1) / 2) / sum(a.n * b.n) AS auc
    FROM tally a JOIN tally b ON a.bled > b.bled
)
SELECT score, count(*) FILTER (bled) AS flagged_cases, count(*) FILTER (NOT bled) AS flagged_controls,
       flagged_cases / (SELECT sum(n) FROM tally WHERE bled) AS sensitivity,
       1 - flagged_controls / (SELECT sum(n) FROM tally WHERE NOT bled) AS specificity,
       flagged_cases / count(*) AS ppv, (SELECT auc FROM contest) AS auc
FROM (SELECT DISTINCT points AS score FROM scored) JOIN scored ON points >= score
GROUP BY score
