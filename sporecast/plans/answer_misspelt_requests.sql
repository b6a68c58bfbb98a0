-- with: specimen_model, requests_model, misspelt_requests, grouped_model
SELECT r.request_id, r.status AS rejected_as, g.prediction FROM g_pred g JOIN rejected r ON r.request_id = g.id
