-- Every click with both coordinates as a two-value feature vector.
SELECT click_id, session_id, [CAST(x AS DOUBLE), CAST(y AS DOUBLE)] AS features
FROM canvas_clicks WHERE x IS NOT NULL AND y IS NOT NULL
