"""aerofence: geofencing aircraft positions against restricted airspace on Spark.

The package is a set of plain functions from DataFrames to DataFrames, grouped as

* ``sources``   - decoding raw inputs (feed captures, broker messages, advisory text, GeoJSON)
* ``functions`` - column expressions (spherical geometry, text cleaning, classification)
* ``operators`` - relational building blocks (zone join, distance, risk scoring, dashboards)
* ``plans``     - jobs with side effects (publishing snapshots, refreshing zones, loading borders)
* ``streaming`` - Structured Streaming jobs built from the above
"""

__version__ = "0.1.0"
