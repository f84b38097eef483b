-- Isotonic fit by its definition: the highest, over all starts at or below a score, of the lowest mean label up to any end at or above it.
WITH g AS (SELECT model_name, probability + 0.0 AS p, sum(label) AS risky, count(*) AS n FROM test_scores GROUP BY ALL),
t AS (SELECT model_name, p, risky, n, sum(risky) OVER w AS risky_to, sum(n) OVER w AS n_to FROM g WINDOW w AS (PARTITION BY model_name ORDER BY p)),
m AS (SELECT i.model_name, i.p, a.p AS start, min((b.risky_to - a.risky_to + a.risky) / (b.n_to - a.n_to + a.n)) AS lowest
  FROM t i JOIN t a ON a.model_name = i.model_name AND a.p <= i.p JOIN t b ON b.model_name = i.model_name AND b.p >= i.p GROUP BY ALL),
f AS (SELECT model_name, p, max(lowest) AS calibrated_probability FROM m GROUP BY ALL)
SELECT score_id, s.model_name, label, probability, calibrated_probability
FROM test_scores s JOIN f ON f.model_name = s.model_name AND f.p = s.probability + 0.0
