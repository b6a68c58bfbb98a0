-- with: specimen_model
SELECT specimen_id, prediction FROM pred
