-- with: specimen_model, requests_model
SELECT request_id, status, detail, prediction FROM answered
