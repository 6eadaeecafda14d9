-- Distinct first and last nodes of every way.
WITH occ AS (
    SELECT w.way_id, t.node_id, t.pos::INTEGER AS pos, len(w.nodes) AS n
    FROM osm_way w, unnest(w.nodes) WITH ORDINALITY AS t(node_id, pos)
)
SELECT DISTINCT way_id, node_id FROM occ WHERE (pos = 1 OR pos = n) AND node_id IS NOT NULL
