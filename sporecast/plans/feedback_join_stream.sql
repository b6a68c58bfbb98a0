SELECT r.request_id, r.client, r.received_at, f.feedback_id, f.verified_at, f.poisonous
FROM (SELECT DISTINCT ON (request_id) * FROM predict_requests) r
JOIN request_feedback f ON f.request_id = r.request_id
 AND f.verified_at >= r.received_at AND f.verified_at <= r.received_at + INTERVAL 30 DAY
