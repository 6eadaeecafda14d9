-- Node references that point at no node of the extract.
WITH occ AS (
    SELECT w.way_id, t.node_id, t.pos::INTEGER AS pos, len(w.nodes) AS n
    FROM osm_way w, unnest(w.nodes) WITH ORDINALITY AS t(node_id, pos)
),
nodes AS (SELECT DISTINCT node_id, geom FROM osm_node)
SELECT way_id, pos, node_id, (pos = 1 OR pos = n) AS at_end
FROM occ o WHERE NOT EXISTS (SELECT 1 FROM nodes x WHERE x.node_id = o.node_id)
