"""transitlake: static public-transit timetable (GTFS) analytics on Spark.

The package loads zipped CSV feeds into typed tables, stages them, builds the
route, stop, direction and timetable marts, and checks the results with
declarative data-quality rules. Every step is a DataFrame transformation, so
Catalyst plans it and the cluster runs it; Python only decodes archive bytes.

Sub-packages:

* ``sources``   - reading stored tables, delivered ZIP archives and JDBC.
* ``functions`` - column expressions: null words, number checks, labels, clock text.
* ``operators`` - staging filters, the five join chains, aggregates and ordering.
* ``plans``     - marts, quality checks, ingestion, publishing and refresh jobs.
* ``streaming`` - continuous ingestion of deliveries with Structured Streaming.
"""

__version__ = "0.1.0"
