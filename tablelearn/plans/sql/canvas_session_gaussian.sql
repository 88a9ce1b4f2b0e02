-- One-component Gaussian mixture per session: mean click and population covariance.
WITH pts AS (SELECT session_id, x, y FROM canvas_clicks WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT session_id, count(*) AS n_points, avg(x) AS mean_x, avg(y) AS mean_y,
       var_pop(x) AS cov_xx, covar_pop(x, y) AS cov_xy, var_pop(y) AS cov_yy
FROM pts GROUP BY session_id
