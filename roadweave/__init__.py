"""roadweave: road-network conflation on Apache Spark.

Cuts map ways into links at their junctions, selects the links that count as
roads, pairs each point observation (a detected bus-stop sign) with its nearest
eligible link within a search radius, draws the connector between the two, and
reads and writes the GeoJSON layers a map viewer loads.  Every step is a lazy
DataFrame transformation built from Spark's own functions.

Two modes run side by side:

* ``compat`` reproduces what the original conflation SQL computes, including
  its known quirks (T-junctions that do not cut the through road, straight
  chords in place of shapes, lengths in degrees x 100, distances in metres).
* ``corrected`` computes what that SQL's comments and column names promise.
"""

COMPAT = "compat"
CORRECTED = "corrected"
MODES = (COMPAT, CORRECTED)

__all__ = ["COMPAT", "CORRECTED", "MODES"]
