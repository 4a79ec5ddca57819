"""fumewatch: carbon-monoxide sensor alerting on Spark.

Raw sensor lines (from landed text files or from tables of landed lines) are
parsed with explicit malformed-line policies, tagged with the station that
reads their feed directory, merged, optionally gated in event time, matched
against one-step threshold patterns and rendered as alerts.  Every operator is
a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code serves batch jobs and Structured Streaming queries.

Packages:

* :mod:`fumewatch.functions` - column expressions: field splitting, number
  parsing and number rendering with the semantics of the JVM text parsers.
* :mod:`fumewatch.sources` - line tables, text files, the station registry,
  file listings and sinks.
* :mod:`fumewatch.operators` - layouts and malformed-line policies,
  patterns, feed merging, ordered scans and the event-time gate.
* :mod:`fumewatch.plans` - the end-to-end alert jobs and reports.
* :mod:`fumewatch.streaming` - directory watching, checkpointed streaming
  jobs and ordered sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
