-- Bus-stop detections whose rows are suspect, with the reason.
WITH per_stop AS (
    SELECT stop_id,
           count(*) AS rows,
           bool_or(last_seen_at < first_seen_at) AS backwards,
           min(image_count) AS min_images,
           bool_or(object_value <> lower(trim(object_value))) AS unclean
    FROM bus_stop
    GROUP BY stop_id
)
SELECT stop_id, 'seen_backwards' AS issue, rows FROM per_stop WHERE backwards
UNION ALL SELECT stop_id, 'repeated_rows', rows FROM per_stop WHERE rows > 1
UNION ALL SELECT stop_id, 'no_images', rows FROM per_stop WHERE min_images < 1
UNION ALL SELECT stop_id, 'raw_sign_class', rows FROM per_stop WHERE unclean
