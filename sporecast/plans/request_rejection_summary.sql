-- with: specimen_model, requests_model
SELECT status, detail, count(*) AS requests, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT request_id, status, detail FROM answered) GROUP BY status, detail
