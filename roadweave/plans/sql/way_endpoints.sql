-- First and last node of every non-empty way.
SELECT way_id, nodes[1] AS first_node_id, nodes[len(nodes)] AS last_node_id
FROM osm_way WHERE len(nodes) > 0
