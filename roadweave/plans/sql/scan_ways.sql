-- Ways with node lists and the five conflation tags.
SELECT way_id, nodes, highway, bicycle, foot, motor_vehicle, oneway FROM osm_way
