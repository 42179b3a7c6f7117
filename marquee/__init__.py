"""marquee: festival box-office and programming analytics on Spark.

The package turns the data work of a film festival (catalogue, schedule,
ticketing, passes, jury and public ratings) into DataFrame jobs that run
over whole tables:

* ``sources``   declared schemas, table loading, validated ingest, sinks
* ``functions`` column-level helpers: exact rounding, prices, labels, text keys
* ``operators`` reusable operators: batch admission, fixed-point replay,
                interval conflicts, rating merges, dense keys, audits
* ``plans``     the named reports and views built from the operators
* ``streaming`` Structured Streaming versions of admission and rating merges
* ``jobs``      one function per named query, taking ``(spark, data_dir)``
"""

__all__ = ["session", "jobs"]
