"""churnlens: subscription retention, churn and winback analytics on Spark.

Every metric is a lazy ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so the same code runs on a laptop sample and on a cluster.

Layout:

* ``churnlens.functions``  column expressions (date parsing, text normalisation,
  bands, seeded draws).
* ``churnlens.sources``    loading, validating and writing the ledger, the change
  feed and viewing sessions.
* ``churnlens.operators``  the metrics: snapshots, cohorts, lifecycle, coverage,
  winback matching, absence bands, usage, data-quality checks, models.
* ``churnlens.plans``      jobs that read a folder of tables and run one metric,
  plus the nightly report.
* ``churnlens.streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
