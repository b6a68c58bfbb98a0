-- with: specimen_model
SELECT coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0) AS accuracy, 0.8::DOUBLE AS min_accuracy,
       coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0) >= 0.8 AS passed
FROM confusion
