-- with: specimen_model
SELECT specimen_id, feature, value FROM unseen
