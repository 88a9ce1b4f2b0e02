-- One-centre k-means per session: mean click and the sum of squared distances to it.
WITH pts AS (SELECT session_id, x, y FROM canvas_clicks WHERE x IS NOT NULL AND y IS NOT NULL),
c AS (SELECT session_id, count(*) AS n_points, avg(x) AS center_x, avg(y) AS center_y FROM pts GROUP BY session_id)
SELECT c.session_id, c.n_points, c.center_x, c.center_y,
       sum((p.x - c.center_x) * (p.x - c.center_x) + (p.y - c.center_y) * (p.y - c.center_y)) AS cost
FROM pts p JOIN c ON p.session_id = c.session_id
GROUP BY c.session_id, c.n_points, c.center_x, c.center_y
