-- with: specimen_model
SELECT poisonous, feature, value, n FROM grid
