-- Seeded exact 80/20 split by label: the first quota rows of each class in md5('42:' || key) order are test.
WITH r AS (SELECT CustomerId, is_high_risk, md5('42:' || CustomerId) AS h FROM labelled_customers WHERE is_high_risk IS NOT NULL),
c AS (SELECT is_high_risk, count(*) AS k FROM r GROUP BY is_high_risk),
s AS (SELECT sum(k) AS n, CAST(ceil(sum(k) * 0.2) AS BIGINT) AS total FROM c),
q AS (SELECT is_high_risk, k, (total * k) // n AS base, (total * k) % n AS rem FROM c, s),
q2 AS (SELECT is_high_risk, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, k DESC, CAST(is_high_risk AS VARCHAR))
    <= (SELECT total FROM s) - (SELECT sum(base) FROM q) THEN 1 ELSE 0 END AS quota FROM q)
SELECT r.CustomerId, r.is_high_risk,
  CASE WHEN row_number() OVER (PARTITION BY r.is_high_risk ORDER BY r.h, r.CustomerId) <= q2.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q2 USING (is_high_risk)
