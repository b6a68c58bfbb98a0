-- with: specimen_model
SELECT feature, value FROM domain
