"""drillyard: a PySpark warehouse for cadet-corps record feeds.

Six raw feeds (registration, unit enrolment, attendance, ranks, camps and
certificate exams) are loaded into a raw layer, cleaned into a keyed layer and
modelled into a star schema of dimensions, facts and summary tables. Every step
is a DataFrame transformation on Spark's built-in functions, so the same code
runs on a laptop and on a large cluster.

Layout:

* ``functions`` - column-level cleaning rules (trimming, vocabularies, dates,
  phones, flags).
* ``sources`` - feed schemas, feed readers and the layered table store.
* ``operators`` - generic DataFrame operators: deduplication, skew-aware joins,
  distributed ordered scans, grading, data-quality checks, graph components.
* ``plans`` - the cadet warehouse itself: cleaned tables, star schema, reports
  and the end-to-end pipeline.
* ``streaming`` - incremental versions of the cleaning and counting jobs on
  Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
