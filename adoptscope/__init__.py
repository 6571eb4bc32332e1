"""adoptscope: product-adoption analytics on Spark.

From an ``users`` table of accounts and an ``engagement`` visit log the library
derives per-account features, sorts accounts into adopted / sporadic / low
cohorts with a rolling-window rule, profiles the cohorts, ingests raw CSV
batches, and tunes a cross-validated random forest that predicts adoption.

Every job is a plain ``DataFrame -> DataFrame`` function (``adoptscope.operators``),
composed into runnable jobs over a folder of tables in ``adoptscope.plans.jobs``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "modeling"]
