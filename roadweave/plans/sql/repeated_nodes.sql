-- Nodes a way visits more than once.
WITH occ AS (
    SELECT w.way_id, t.node_id, t.pos::INTEGER AS pos, len(w.nodes) AS n
    FROM osm_way w, unnest(w.nodes) WITH ORDINALITY AS t(node_id, pos)
)
SELECT way_id, node_id, count(*)::INTEGER AS visits FROM occ GROUP BY way_id, node_id HAVING count(*) >= 2
