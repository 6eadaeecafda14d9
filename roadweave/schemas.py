"""Declared schemas for every input and stage table.

Inputs are always read with these schemas, never inferred, so that a changed
file layout fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

POINT = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)
LINE = T.ArrayType(POINT)

TAGS = ("highway", "bicycle", "foot", "motor_vehicle", "oneway")

OSM_WAY = T.StructType(
    [
        T.StructField("way_id", T.LongType()),
        T.StructField("nodes", T.ArrayType(T.LongType())),
        T.StructField("highway", T.StringType()),
        T.StructField("bicycle", T.StringType()),
        T.StructField("foot", T.StringType()),
        T.StructField("motor_vehicle", T.StringType()),
        T.StructField("oneway", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("changeset_id", T.LongType()),
        T.StructField("edited_at", T.TimestampNTZType()),
    ]
)

OSM_NODE = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("geom", POINT),
        T.StructField("version", T.IntegerType()),
        T.StructField("changeset_id", T.LongType()),
        T.StructField("edited_at", T.TimestampNTZType()),
    ]
)

BUS_STOP = T.StructType(
    [
        T.StructField("stop_id", T.LongType()),
        T.StructField("geom", POINT),
        T.StructField("object_value", T.StringType()),
        T.StructField("first_seen_at", T.TimestampNTZType()),
        T.StructField("last_seen_at", T.TimestampNTZType()),
        T.StructField("image_count", T.IntegerType()),
    ]
)

_EDIT = [T.StructField("edit_id", T.LongType()), T.StructField("batch_id", T.LongType()), T.StructField("visible", T.BooleanType())]
WAY_EDIT = T.StructType([*_EDIT, *OSM_WAY.fields])
NODE_EDIT = T.StructType([*_EDIT, *OSM_NODE.fields])

STOP_SIGHTING = T.StructType(
    [
        T.StructField("sighting_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("stop_id", T.LongType()),
        T.StructField("geom", POINT),
        T.StructField("object_value", T.StringType()),
        T.StructField("seen_at", T.TimestampNTZType()),
    ]
)

LAYER_FILE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

# Stage tables.
LINK_COLUMNS = (
    "link_id",
    "length_cm",
    "way_id",
    "ref_node_id",
    "non_ref_node_id",
    "geometry",
) + TAGS

MATCH_COLUMNS = ("link_id", "geometry", "sign_id", "dist_cm")
CONNECTION_COLUMNS = ("link_id", "sign_id", "length_cm", "geometry")

# Properties a viewer layer file may carry, with their declared types.
LAYER_PROPERTIES = T.StructType(
    [
        T.StructField("link_id", T.LongType()),
        T.StructField("sign_id", T.LongType()),
        T.StructField("way_id", T.LongType()),
        T.StructField("dist_cm", T.IntegerType()),
        T.StructField("length_cm", T.IntegerType()),
        T.StructField("highway", T.StringType()),
    ]
)

# Properties each layer is written with, in the order of its files.
LAYERS = {
    "roads": T.StructType(
        [
            T.StructField("link_id", T.LongType()),
            T.StructField("length_cm", T.DoubleType()),
            T.StructField("way_id", T.LongType()),
            T.StructField("ref_node_id", T.LongType()),
            T.StructField("non_ref_node_id", T.LongType()),
            *[T.StructField(t, T.StringType()) for t in TAGS],
        ]
    ),
    "bus_stop_link": T.StructType(
        [
            T.StructField("dist_cm", T.IntegerType()),
            T.StructField("link_id", T.LongType()),
            T.StructField("sign_id", T.LongType()),
        ]
    ),
    "connection": T.StructType(
        [
            T.StructField("link_id", T.LongType()),
            T.StructField("sign_id", T.LongType()),
            T.StructField("length_cm", T.IntegerType()),
        ]
    ),
}

LAYER_FEATURE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("index", T.IntegerType()),
        T.StructField("link_id", T.LongType()),
        T.StructField("sign_id", T.LongType()),
        T.StructField("way_id", T.LongType()),
        T.StructField("dist_cm", T.IntegerType()),
        T.StructField("length_cm", T.IntegerType()),
        T.StructField("highway", T.StringType()),
        T.StructField("geometry_type", T.StringType()),
        T.StructField("coordinates", LINE),
    ]
)
