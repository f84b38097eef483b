-- Each numeric column's correlation with FraudResult, strongest first.
SELECT * FROM (
SELECT 'CountryCode' AS "column", round_even(CASE WHEN regr_sxx(CAST(CountryCode AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(CountryCode AS DOUBLE), CAST(FraudResult AS DOUBLE)) > 0 THEN regr_sxy(CAST(CountryCode AS DOUBLE), CAST(FraudResult AS DOUBLE)) / sqrt(regr_sxx(CAST(CountryCode AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(CountryCode AS DOUBLE), CAST(FraudResult AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'PricingStrategy' AS "column", round_even(CASE WHEN regr_sxx(CAST(PricingStrategy AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(PricingStrategy AS DOUBLE), CAST(FraudResult AS DOUBLE)) > 0 THEN regr_sxy(CAST(PricingStrategy AS DOUBLE), CAST(FraudResult AS DOUBLE)) / sqrt(regr_sxx(CAST(PricingStrategy AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(PricingStrategy AS DOUBLE), CAST(FraudResult AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'FraudResult' AS "column", round_even(CASE WHEN regr_sxx(CAST(FraudResult AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(FraudResult AS DOUBLE), CAST(FraudResult AS DOUBLE)) > 0 THEN regr_sxy(CAST(FraudResult AS DOUBLE), CAST(FraudResult AS DOUBLE)) / sqrt(regr_sxx(CAST(FraudResult AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(FraudResult AS DOUBLE), CAST(FraudResult AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'Amount' AS "column", round_even(CASE WHEN regr_sxx(amt, CAST(FraudResult AS DOUBLE)) * regr_syy(amt, CAST(FraudResult AS DOUBLE)) > 0 THEN regr_sxy(amt, CAST(FraudResult AS DOUBLE)) / sqrt(regr_sxx(amt, CAST(FraudResult AS DOUBLE)) * regr_syy(amt, CAST(FraudResult AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'Value' AS "column", round_even(CASE WHEN regr_sxx(CAST(Value AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(Value AS DOUBLE), CAST(FraudResult AS DOUBLE)) > 0 THEN regr_sxy(CAST(Value AS DOUBLE), CAST(FraudResult AS DOUBLE)) / sqrt(regr_sxx(CAST(Value AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(Value AS DOUBLE), CAST(FraudResult AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t) ORDER BY corr DESC NULLS LAST, "column"
