-- with: specimen_model
SELECT
  coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0) AS accuracy,
  coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * (tp::DOUBLE / nullif(tp + fp, 0)) * (tp::DOUBLE / nullif(tp + fn, 0))
           / nullif(tp::DOUBLE / nullif(tp + fp, 0) + tp::DOUBLE / nullif(tp + fn, 0), 0), 0) AS f1_score,
  coalesce(exact::DOUBLE / nullif(n, 0), 0) AS exact_match_accuracy,
  n AS total_samples, tp + tn AS correct_predictions, n - tp - tn AS incorrect_predictions
FROM confusion
