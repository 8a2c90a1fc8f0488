"""Real-time transit feed analytics on Spark.

Decodes GTFS-Realtime feed snapshots into vehicle and stop-update tables,
tracks trips with an interval join of the two, scores arrival delays with a
rolling per-route ARIMA(1,1,1) forecast, and builds the live-trip and anomaly
reports.  Every job is a DataFrame plan that runs on historical tables and,
where it makes sense, under Structured Streaming.

Layout:

* ``sources``   table readers, protobuf decoding, fetch-log resolution, sinks
* ``operators`` DataFrame -> DataFrame building blocks (flatten, join, history,
  forecast, aggregates)
* ``functions`` column expressions for report labels and field defaults
* ``plans``     end-to-end batch jobs over a folder of tables
* ``streaming`` Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
