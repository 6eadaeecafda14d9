-- Node positions, one row per node id.
SELECT DISTINCT node_id, geom FROM osm_node
