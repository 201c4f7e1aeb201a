"""tidemark: geolocated sensor observations on Spark.

Raw drifting-buoy files, fixed-station feeds and wide seasonal well
surveys are normalised into one table of signals (one measurement at one
place and time, with provenance and confidence), loaded with atomic,
restartable commits, and analysed with radius searches on the WGS84
ellipsoid, grids, trends, outlier checks, registry reports and streams.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
the signal store), ``operators`` (reusable DataFrame operators), ``plans``
(the queries) and ``streaming`` (Structured Streaming jobs).
"""
