-- The model with the highest rounded AUC; the first trained wins a tie.
SELECT a.model_name AS Model, CAST(o.o AS INTEGER) AS train_order, round_even(a.roc_auc, 4) AS roc_auc
FROM {{roc_auc}} a JOIN (SELECT model_name, min(train_order) AS o FROM test_scores GROUP BY 1) o USING (model_name)
ORDER BY round_even(a.roc_auc, 4) DESC NULLS LAST, o.o LIMIT 1
