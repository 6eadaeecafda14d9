-- Node occurrences with the node's position; unknown nodes drop out.
WITH occ AS (
    SELECT w.way_id, t.node_id, t.pos::INTEGER AS pos, len(w.nodes) AS n
    FROM osm_way w, unnest(w.nodes) WITH ORDINALITY AS t(node_id, pos)
),
nodes AS (SELECT DISTINCT node_id, geom FROM osm_node)
SELECT o.way_id, o.pos, o.node_id, n.geom FROM occ o JOIN nodes n ON o.node_id = n.node_id
