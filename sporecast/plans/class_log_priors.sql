-- with: specimen_model
SELECT poisonous, n, log_prior FROM priors
