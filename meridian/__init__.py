"""meridian: Spark-native analytics over messy public datasets.

The library turns raw landed tables into rankings, indices and statistical
findings. Everything is expressed with the DataFrame API so Catalyst plans the
work: weekly chart streaks, housing and wage panels, point-in-polygon counts,
revision analysis of time series, and grouped binomial models.

Sub-packages:

* ``sources``   - readers and writers for landed files and stored tables
* ``functions`` - ``Column -> Column`` helpers (text, numbers, dates, formats)
* ``operators`` - ``DataFrame -> DataFrame`` building blocks
* ``plans``     - the analyses, one function per question answered
* ``streaming`` - incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"
