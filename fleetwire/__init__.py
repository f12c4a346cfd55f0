"""fleetwire: device-message analytics on Spark.

GPS trackers publish comma-separated payloads to a publish/subscribe broker.
This package lands those messages as a replayable table, parses them into
typed records, counts them over tumbling and sliding arrival windows, tracks
delivery of outbound messages, and connects Spark to the broker itself.

Subpackages:

* ``functions``  - column expressions (payload decoding, splitting, topic filters)
* ``operators``  - DataFrame-to-DataFrame operators (parsing, windows, sessions, ...)
* ``sources``    - table reading, the archive, and the broker connector
* ``streaming``  - checkpointed streaming jobs and file sinks
* ``plans``      - complete jobs over the standard tables, one per report
"""

__version__ = "0.1.0"
