-- with: specimen_model
SELECT poisonous, feature, value, n, smoothed, log_prob FROM lik
