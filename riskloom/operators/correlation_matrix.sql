-- Pearson correlation of every ordered pair of numeric columns, 2 places; null when constant.
SELECT 'CountryCode' AS col_a, 'CountryCode' AS col_b, round_even(CASE WHEN regr_sxx(CAST(CountryCode AS DOUBLE), CAST(CountryCode AS DOUBLE)) * regr_syy(CAST(CountryCode AS DOUBLE), CAST(CountryCode AS DOUBLE)) > 0 THEN regr_sxy(CAST(CountryCode AS DOUBLE), CAST(CountryCode AS DOUBLE)) / sqrt(regr_sxx(CAST(CountryCode AS DOUBLE), CAST(CountryCode AS DOUBLE)) * regr_syy(CAST(CountryCode AS DOUBLE), CAST(CountryCode AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'CountryCode' AS col_a, 'PricingStrategy' AS col_b, round_even(CASE WHEN regr_sxx(CAST(CountryCode AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) * regr_syy(CAST(CountryCode AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) > 0 THEN regr_sxy(CAST(CountryCode AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) / sqrt(regr_sxx(CAST(CountryCode AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) * regr_syy(CAST(CountryCode AS DOUBLE), CAST(PricingStrategy AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'CountryCode' AS col_a, 'FraudResult' AS col_b, round_even(CASE WHEN regr_sxx(CAST(CountryCode AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(CountryCode AS DOUBLE), CAST(FraudResult AS DOUBLE)) > 0 THEN regr_sxy(CAST(CountryCode AS DOUBLE), CAST(FraudResult AS DOUBLE)) / sqrt(regr_sxx(CAST(CountryCode AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(CountryCode AS DOUBLE), CAST(FraudResult AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'CountryCode' AS col_a, 'Amount' AS col_b, round_even(CASE WHEN regr_sxx(CAST(CountryCode AS DOUBLE), amt) * regr_syy(CAST(CountryCode AS DOUBLE), amt) > 0 THEN regr_sxy(CAST(CountryCode AS DOUBLE), amt) / sqrt(regr_sxx(CAST(CountryCode AS DOUBLE), amt) * regr_syy(CAST(CountryCode AS DOUBLE), amt)) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'CountryCode' AS col_a, 'Value' AS col_b, round_even(CASE WHEN regr_sxx(CAST(CountryCode AS DOUBLE), CAST(Value AS DOUBLE)) * regr_syy(CAST(CountryCode AS DOUBLE), CAST(Value AS DOUBLE)) > 0 THEN regr_sxy(CAST(CountryCode AS DOUBLE), CAST(Value AS DOUBLE)) / sqrt(regr_sxx(CAST(CountryCode AS DOUBLE), CAST(Value AS DOUBLE)) * regr_syy(CAST(CountryCode AS DOUBLE), CAST(Value AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'PricingStrategy' AS col_a, 'CountryCode' AS col_b, round_even(CASE WHEN regr_sxx(CAST(PricingStrategy AS DOUBLE), CAST(CountryCode AS DOUBLE)) * regr_syy(CAST(PricingStrategy AS DOUBLE), CAST(CountryCode AS DOUBLE)) > 0 THEN regr_sxy(CAST(PricingStrategy AS DOUBLE), CAST(CountryCode AS DOUBLE)) / sqrt(regr_sxx(CAST(PricingStrategy AS DOUBLE), CAST(CountryCode AS DOUBLE)) * regr_syy(CAST(PricingStrategy AS DOUBLE), CAST(CountryCode AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'PricingStrategy' AS col_a, 'PricingStrategy' AS col_b, round_even(CASE WHEN regr_sxx(CAST(PricingStrategy AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) * regr_syy(CAST(PricingStrategy AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) > 0 THEN regr_sxy(CAST(PricingStrategy AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) / sqrt(regr_sxx(CAST(PricingStrategy AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) * regr_syy(CAST(PricingStrategy AS DOUBLE), CAST(PricingStrategy AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'PricingStrategy' AS col_a, 'FraudResult' AS col_b, round_even(CASE WHEN regr_sxx(CAST(PricingStrategy AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(PricingStrategy AS DOUBLE), CAST(FraudResult AS DOUBLE)) > 0 THEN regr_sxy(CAST(PricingStrategy AS DOUBLE), CAST(FraudResult AS DOUBLE)) / sqrt(regr_sxx(CAST(PricingStrategy AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(PricingStrategy AS DOUBLE), CAST(FraudResult AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'PricingStrategy' AS col_a, 'Amount' AS col_b, round_even(CASE WHEN regr_sxx(CAST(PricingStrategy AS DOUBLE), amt) * regr_syy(CAST(PricingStrategy AS DOUBLE), amt) > 0 THEN regr_sxy(CAST(PricingStrategy AS DOUBLE), amt) / sqrt(regr_sxx(CAST(PricingStrategy AS DOUBLE), amt) * regr_syy(CAST(PricingStrategy AS DOUBLE), amt)) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'PricingStrategy' AS col_a, 'Value' AS col_b, round_even(CASE WHEN regr_sxx(CAST(PricingStrategy AS DOUBLE), CAST(Value AS DOUBLE)) * regr_syy(CAST(PricingStrategy AS DOUBLE), CAST(Value AS DOUBLE)) > 0 THEN regr_sxy(CAST(PricingStrategy AS DOUBLE), CAST(Value AS DOUBLE)) / sqrt(regr_sxx(CAST(PricingStrategy AS DOUBLE), CAST(Value AS DOUBLE)) * regr_syy(CAST(PricingStrategy AS DOUBLE), CAST(Value AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'FraudResult' AS col_a, 'CountryCode' AS col_b, round_even(CASE WHEN regr_sxx(CAST(FraudResult AS DOUBLE), CAST(CountryCode AS DOUBLE)) * regr_syy(CAST(FraudResult AS DOUBLE), CAST(CountryCode AS DOUBLE)) > 0 THEN regr_sxy(CAST(FraudResult AS DOUBLE), CAST(CountryCode AS DOUBLE)) / sqrt(regr_sxx(CAST(FraudResult AS DOUBLE), CAST(CountryCode AS DOUBLE)) * regr_syy(CAST(FraudResult AS DOUBLE), CAST(CountryCode AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'FraudResult' AS col_a, 'PricingStrategy' AS col_b, round_even(CASE WHEN regr_sxx(CAST(FraudResult AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) * regr_syy(CAST(FraudResult AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) > 0 THEN regr_sxy(CAST(FraudResult AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) / sqrt(regr_sxx(CAST(FraudResult AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) * regr_syy(CAST(FraudResult AS DOUBLE), CAST(PricingStrategy AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'FraudResult' AS col_a, 'FraudResult' AS col_b, round_even(CASE WHEN regr_sxx(CAST(FraudResult AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(FraudResult AS DOUBLE), CAST(FraudResult AS DOUBLE)) > 0 THEN regr_sxy(CAST(FraudResult AS DOUBLE), CAST(FraudResult AS DOUBLE)) / sqrt(regr_sxx(CAST(FraudResult AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(FraudResult AS DOUBLE), CAST(FraudResult AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'FraudResult' AS col_a, 'Amount' AS col_b, round_even(CASE WHEN regr_sxx(CAST(FraudResult AS DOUBLE), amt) * regr_syy(CAST(FraudResult AS DOUBLE), amt) > 0 THEN regr_sxy(CAST(FraudResult AS DOUBLE), amt) / sqrt(regr_sxx(CAST(FraudResult AS DOUBLE), amt) * regr_syy(CAST(FraudResult AS DOUBLE), amt)) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'FraudResult' AS col_a, 'Value' AS col_b, round_even(CASE WHEN regr_sxx(CAST(FraudResult AS DOUBLE), CAST(Value AS DOUBLE)) * regr_syy(CAST(FraudResult AS DOUBLE), CAST(Value AS DOUBLE)) > 0 THEN regr_sxy(CAST(FraudResult AS DOUBLE), CAST(Value AS DOUBLE)) / sqrt(regr_sxx(CAST(FraudResult AS DOUBLE), CAST(Value AS DOUBLE)) * regr_syy(CAST(FraudResult AS DOUBLE), CAST(Value AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'Amount' AS col_a, 'CountryCode' AS col_b, round_even(CASE WHEN regr_sxx(amt, CAST(CountryCode AS DOUBLE)) * regr_syy(amt, CAST(CountryCode AS DOUBLE)) > 0 THEN regr_sxy(amt, CAST(CountryCode AS DOUBLE)) / sqrt(regr_sxx(amt, CAST(CountryCode AS DOUBLE)) * regr_syy(amt, CAST(CountryCode AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'Amount' AS col_a, 'PricingStrategy' AS col_b, round_even(CASE WHEN regr_sxx(amt, CAST(PricingStrategy AS DOUBLE)) * regr_syy(amt, CAST(PricingStrategy AS DOUBLE)) > 0 THEN regr_sxy(amt, CAST(PricingStrategy AS DOUBLE)) / sqrt(regr_sxx(amt, CAST(PricingStrategy AS DOUBLE)) * regr_syy(amt, CAST(PricingStrategy AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'Amount' AS col_a, 'FraudResult' AS col_b, round_even(CASE WHEN regr_sxx(amt, CAST(FraudResult AS DOUBLE)) * regr_syy(amt, CAST(FraudResult AS DOUBLE)) > 0 THEN regr_sxy(amt, CAST(FraudResult AS DOUBLE)) / sqrt(regr_sxx(amt, CAST(FraudResult AS DOUBLE)) * regr_syy(amt, CAST(FraudResult AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'Amount' AS col_a, 'Amount' AS col_b, round_even(CASE WHEN regr_sxx(amt, amt) * regr_syy(amt, amt) > 0 THEN regr_sxy(amt, amt) / sqrt(regr_sxx(amt, amt) * regr_syy(amt, amt)) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'Amount' AS col_a, 'Value' AS col_b, round_even(CASE WHEN regr_sxx(amt, CAST(Value AS DOUBLE)) * regr_syy(amt, CAST(Value AS DOUBLE)) > 0 THEN regr_sxy(amt, CAST(Value AS DOUBLE)) / sqrt(regr_sxx(amt, CAST(Value AS DOUBLE)) * regr_syy(amt, CAST(Value AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'Value' AS col_a, 'CountryCode' AS col_b, round_even(CASE WHEN regr_sxx(CAST(Value AS DOUBLE), CAST(CountryCode AS DOUBLE)) * regr_syy(CAST(Value AS DOUBLE), CAST(CountryCode AS DOUBLE)) > 0 THEN regr_sxy(CAST(Value AS DOUBLE), CAST(CountryCode AS DOUBLE)) / sqrt(regr_sxx(CAST(Value AS DOUBLE), CAST(CountryCode AS DOUBLE)) * regr_syy(CAST(Value AS DOUBLE), CAST(CountryCode AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'Value' AS col_a, 'PricingStrategy' AS col_b, round_even(CASE WHEN regr_sxx(CAST(Value AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) * regr_syy(CAST(Value AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) > 0 THEN regr_sxy(CAST(Value AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) / sqrt(regr_sxx(CAST(Value AS DOUBLE), CAST(PricingStrategy AS DOUBLE)) * regr_syy(CAST(Value AS DOUBLE), CAST(PricingStrategy AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'Value' AS col_a, 'FraudResult' AS col_b, round_even(CASE WHEN regr_sxx(CAST(Value AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(Value AS DOUBLE), CAST(FraudResult AS DOUBLE)) > 0 THEN regr_sxy(CAST(Value AS DOUBLE), CAST(FraudResult AS DOUBLE)) / sqrt(regr_sxx(CAST(Value AS DOUBLE), CAST(FraudResult AS DOUBLE)) * regr_syy(CAST(Value AS DOUBLE), CAST(FraudResult AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'Value' AS col_a, 'Amount' AS col_b, round_even(CASE WHEN regr_sxx(CAST(Value AS DOUBLE), amt) * regr_syy(CAST(Value AS DOUBLE), amt) > 0 THEN regr_sxy(CAST(Value AS DOUBLE), amt) / sqrt(regr_sxx(CAST(Value AS DOUBLE), amt) * regr_syy(CAST(Value AS DOUBLE), amt)) END, 2) AS corr FROM {{typed_transactions}} t
UNION ALL SELECT 'Value' AS col_a, 'Value' AS col_b, round_even(CASE WHEN regr_sxx(CAST(Value AS DOUBLE), CAST(Value AS DOUBLE)) * regr_syy(CAST(Value AS DOUBLE), CAST(Value AS DOUBLE)) > 0 THEN regr_sxy(CAST(Value AS DOUBLE), CAST(Value AS DOUBLE)) / sqrt(regr_sxx(CAST(Value AS DOUBLE), CAST(Value AS DOUBLE)) * regr_syy(CAST(Value AS DOUBLE), CAST(Value AS DOUBLE))) END, 2) AS corr FROM {{typed_transactions}} t
