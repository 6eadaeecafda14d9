-- Bus-stop detections, one row per detection id.
SELECT DISTINCT stop_id AS sign_id, geom FROM bus_stop
