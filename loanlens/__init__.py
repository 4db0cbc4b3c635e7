"""loanlens: lending-portfolio analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- table readers, the typed loan-book loader and JSON request ingestion.
* ``functions`` -- column helpers (text cleaning, rounding, validity tests) and the
  bucketed running-sum / exact-rank building blocks used by curves and splits.
* ``operators`` -- DataFrame -> DataFrame operators: data quality, identity
  reconciliation, underwriting, profiling, feature preparation, training,
  decisions, evaluation and explanations.
* ``plans``     -- jobs that read the portfolio tables and compose operators into
  one answer; every job has the signature ``job(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of OTP auditing and request scoring.
"""

__version__ = "0.1.0"
