"""podium: results of multi-sport Games on Spark.

The library ingests the raw result files of the Games and their lookup tables,
publishes one wide table of entries (one athlete in one event at one Games),
harmonises historical committee codes, appends later editions, and answers the
questions analysts ask of it: medal tables, event winners, programmes,
participation trends and gender balance.

Every function is a ``DataFrame -> DataFrame`` transformation built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the scans and
plans the joins; nothing runs a job except the sinks.

Sub-packages:

* ``podium.sources``   - declared schemas, scans and sinks.
* ``podium.functions`` - column expressions: code recoding, labels, casts, shares.
* ``podium.operators`` - relational building blocks: size-checked joins,
  grouped counts, ranking, approximate aggregates, graph components.
* ``podium.plans``     - the ingestion job and the reports.
* ``podium.streaming`` - incremental ingestion and live aggregates.
* ``podium.jobs``      - ready-to-run jobs taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
