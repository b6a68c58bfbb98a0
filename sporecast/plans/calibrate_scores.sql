-- with: specimen_model
, margins AS (
  SELECT k.poisonous, round(sum(CASE s.poisonous WHEN 'p' THEN score ELSE -score END), 6) AS margin
  FROM scores s JOIN kept k USING (specimen_id) GROUP BY specimen_id, k.poisonous
),
-- Rows (x) and poisonous ones (y) up to each margin.  The bands lie between the corners of the lower hull of these points.
steps AS (
  SELECT margin, sum(count(*)) OVER w AS x, sum(count(*) FILTER (WHERE poisonous = 'p')) OVER w AS y
  FROM margins GROUP BY margin WINDOW w AS (ORDER BY margin)
),
points AS (SELECT x, y FROM steps UNION ALL SELECT 0, 0),
corners AS (
  SELECT i.x, i.y FROM points i, points o WHERE i.x > 0 GROUP BY i.x, i.y
  HAVING max(CASE WHEN o.x < i.x THEN (i.y - o.y) / (i.x - o.x) END)
       < coalesce(min(CASE WHEN o.x > i.x THEN (o.y - i.y) / (o.x - i.x) END), 2)
),
bands AS (SELECT row_number() OVER w AS band, x, y, lag(x, 1, 0) OVER w AS x0, lag(y, 1, 0) OVER w AS y0 FROM corners WINDOW w AS (ORDER BY x))
SELECT band::INT AS band, min(margin) AS margin_from, max(margin) AS margin_to,
  (b.x - x0)::BIGINT AS rows, (b.y - y0)::BIGINT AS poisonous_rows, ((b.y - y0) / (b.x - x0))::DOUBLE AS probability
FROM bands b JOIN steps s ON s.x > b.x0 AND s.x <= b.x GROUP BY band, b.x, b.y, x0, y0
