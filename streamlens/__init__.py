"""streamlens: stream analytics over message-queue topics, change feeds and log files, on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators that compose with
``DataFrame.transform`` and run on batch tables as well as Structured Streaming:

* ``functions``  - column expressions shared by every parser (Java-style splitting, strict integers).
* ``sources``    - readers for topic dumps, Kafka, landing folders and growing log files.
* ``operators``  - parsers, aggregates, ordered scans, windows, CDC folding and enrichment, hash sinks.
* ``plans``      - end-to-end jobs over a folder of tables, one function per published result.
* ``streaming``  - restart-safe streaming jobs built on the same operators.
"""

__version__ = "0.1.0"
