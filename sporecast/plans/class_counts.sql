-- with: specimen_model
SELECT poisonous, n_c AS n, sum(n_c) OVER ()::BIGINT AS total FROM class_n
