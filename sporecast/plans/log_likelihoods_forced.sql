-- with: specimen_model
SELECT poisonous, feature, value, n, true AS smoothed, ln((n + 1)::DOUBLE / (n_c + vf)::DOUBLE) AS log_prob FROM grid2
