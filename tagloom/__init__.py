"""tagloom: shop user profiling on Spark.

The package turns an online shop's raw inputs -- app log lines, database change
envelopes and dimension snapshots -- into clean tables, windowed traffic and
trade summaries, behavioural age-band scores and a fused age-band label per
user.  Every job is a function from DataFrames (or table folders) to a
DataFrame, so the same logic runs as a batch job over Parquet and inside
Structured Streaming micro-batches.

Layout:

* ``sources``    -- reading tables, change envelopes and app log lines; sinks.
* ``functions``  -- column expressions: calendar, demographics, weights, scoring.
* ``operators``  -- reusable relational building blocks (band joins, keyed
  folds and running steps, new-visitor repair, Bloom-filter dedupe,
  dimension enrichment).
* ``plans``      -- the jobs themselves, one function per output table.
* ``streaming``  -- Structured Streaming jobs with checkpointed, replay-safe
  sinks.
"""

__all__ = ["session"]
