-- Ways whose node list keeps them out of the network, with the reason.
WITH occ AS (
    SELECT w.way_id, t.node_id, t.pos::INTEGER AS pos, len(w.nodes) AS n
    FROM osm_way w, unnest(w.nodes) WITH ORDINALITY AS t(node_id, pos)
),
nodes AS (SELECT DISTINCT node_id, geom FROM osm_node),
missing AS (
    SELECT way_id,
           count(*)::INTEGER AS missing,
           bool_or(pos = 1 OR pos = n) AS end_missing,
           bool_or(pos > 1 AND pos < n) AS interior_missing
    FROM occ o WHERE NOT EXISTS (SELECT 1 FROM nodes x WHERE x.node_id = o.node_id)
    GROUP BY way_id
),
per_way AS (
    SELECT w.way_id, coalesce(len(w.nodes), 0)::INTEGER AS positions, w.nodes IS NULL AS is_null,
           coalesce(m.missing, 0)::INTEGER AS missing,
           coalesce(m.end_missing, false) AS end_missing,
           coalesce(m.interior_missing, false) AS interior_missing
    FROM osm_way w LEFT JOIN missing m ON w.way_id = m.way_id
)
SELECT way_id, 'null_nodes' AS issue, positions, missing FROM per_way WHERE is_null
UNION ALL SELECT way_id, 'empty_nodes', positions, missing FROM per_way WHERE NOT is_null AND positions = 0
UNION ALL SELECT way_id, 'single_node', positions, missing FROM per_way WHERE positions = 1
UNION ALL SELECT way_id, 'missing_end_node', positions, missing FROM per_way WHERE end_missing
UNION ALL SELECT way_id, 'missing_interior_node', positions, missing FROM per_way WHERE interior_missing
