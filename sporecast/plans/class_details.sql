-- with: specimen_model
SELECT l.feature, l.value, l.log_prob, p.log_prior
FROM lik l JOIN priors p ON p.poisonous = l.poisonous
WHERE l.poisonous = 'p'
