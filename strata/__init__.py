"""strata: Spark jobs for ground-monitoring instrument readings.

Readings from piezometers, water standpipes, settlement markers, extensometers
and strain gauges arrive as JSON snapshots on a log topic or as landed files.
The package parses and cleans them, merges them per borehole, keeps a history
table and per-instrument topics, and builds reports, alerts and time-series
views on top.  Every step is a DataFrame transformation, so the same code runs
on a laptop and on a cluster.

Layout:

* ``sources``   - readers and writers for tables, topics, landing folders, feeds
* ``functions`` - column expressions: JSON envelopes, timestamps, merges, messages
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - complete jobs over a folder of tables, one function per job
* ``streaming`` - Structured Streaming jobs and stateful operators
"""

__version__ = "0.1.0"
