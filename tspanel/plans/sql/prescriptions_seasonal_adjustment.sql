-- Multiplicative moving-average decomposition of each drug class's monthly cost.
WITH r AS (SELECT DISTINCT ON (atc2, concession, month, type) * FROM prescriptions),
c AS (SELECT atc2, month, sum(cost) AS cost FROM r GROUP BY ALL HAVING sum(cost) IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY atc2 ORDER BY month) AS i, min(cost) OVER (PARTITION BY atc2) > 0 AS positive FROM c),
t AS (
    SELECT a.atc2, a.month, a.cost,
           CASE WHEN a.positive AND count(b.i) = 13
                THEN sum(b.cost * CASE WHEN abs(b.i - a.i) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
    FROM p a LEFT JOIN p b ON b.atc2 = a.atc2 AND abs(b.i - a.i) <= 6
    GROUP BY a.atc2, a.month, a.cost, a.positive
),
x AS (SELECT atc2, month(month) AS m, avg(cost / trend) AS idx FROM t GROUP BY ALL),
s AS (SELECT atc2, m, idx / avg(idx) OVER (PARTITION BY atc2) AS seasonal FROM x)
SELECT t.atc2, t.month, t.cost, t.trend, s.seasonal, t.cost / (t.trend * s.seasonal) AS remainder, t.cost / s.seasonal AS adjusted
FROM t JOIN s ON s.atc2 = t.atc2 AND s.m = month(t.month)
