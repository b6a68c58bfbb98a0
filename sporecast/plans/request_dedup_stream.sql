SELECT DISTINCT ON (request_id) request_id, sent_at, received_at, client FROM predict_requests
