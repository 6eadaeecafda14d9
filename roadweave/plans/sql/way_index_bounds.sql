-- First and last 1-based position of every non-empty node list.
SELECT way_id, 1 AS index_min, len(nodes)::INTEGER AS index_max
FROM osm_way WHERE len(nodes) > 0
