-- Five hold-out metrics per model, best rounded AUC first, then training order.
SELECT b.model_name AS Model, b.accuracy, b.precision, b.recall, b.f1, round_even(a.roc_auc, 4) AS roc_auc
FROM {{binary_metrics}} b JOIN {{roc_auc}} a USING (model_name)
JOIN (SELECT model_name, min(train_order) AS o FROM test_scores GROUP BY 1) o USING (model_name)
ORDER BY roc_auc DESC NULLS LAST, o.o
