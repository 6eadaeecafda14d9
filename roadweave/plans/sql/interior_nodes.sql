-- Occurrences at positions other than a way's first and last.
WITH occ AS (
    SELECT w.way_id, t.node_id, t.pos::INTEGER AS pos, len(w.nodes) AS n
    FROM osm_way w, unnest(w.nodes) WITH ORDINALITY AS t(node_id, pos)
)
SELECT way_id, node_id FROM occ WHERE pos > 1 AND pos < n
