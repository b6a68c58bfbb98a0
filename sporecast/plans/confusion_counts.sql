-- with: specimen_model
SELECT tp, fp, tn, fn FROM confusion
