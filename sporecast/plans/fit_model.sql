-- with: specimen_model
SELECT poisonous, NULL::VARCHAR AS feature, NULL::VARCHAR AS value, n, log_prior AS log_weight FROM priors
UNION ALL
SELECT poisonous, feature, value, n, log_prob AS log_weight FROM lik
