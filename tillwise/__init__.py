"""tillwise: enrich and summarise store-checkout event logs with Spark.

Product scans are looked up against customer, store and register changelogs
and gathered into one basket per customer per minute, with late-data rules
that match a record-at-a-time stream processor.  The same DataFrame
functions serve batch replays of a whole log and Structured Streaming jobs.

Subpackages:

* ``sources``   read keyed logs, decode JSON strictly, quarantine and publish
* ``functions`` column expressions and the small per-value JSON helper
* ``operators`` compaction, lookups, lateness, baskets, routing
* ``plans``     whole batch jobs, one per published result
* ``streaming`` checkpointed streaming versions of the jobs
"""
