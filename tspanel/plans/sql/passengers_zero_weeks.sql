-- Weeks with zero passengers per route and class.
SELECT airports, class, count(DISTINCT CASE WHEN y = 0 THEN ds END) AS zero_weeks,
       min(CASE WHEN y = 0 THEN ds END) AS first_zero, max(CASE WHEN y = 0 THEN ds END) AS last_zero,
       count(*) AS weeks
FROM passengers GROUP BY airports, class
