"""quarry: numeric profiling, word statistics and weighted k-median clustering on Spark.

The package is organised by layer:

* ``quarry.functions``  -- column expressions (tokenizer, UTF-16 length, decimal
  parsing, Euclidean distance, keyed uniforms).  Pure JVM-side expressions.
* ``quarry.sources``    -- readers for raw number, point and corpus text and the
  cleaning rules (deduplication, validation) for the typed tables.
* ``quarry.operators``  -- DataFrame-in / DataFrame-out building blocks:
  numeric statistics, word counts, sketches, point-to-center joins, seeding,
  Lloyd refinement and coreset k-median.
* ``quarry.plans``      -- end-to-end jobs over a folder of Parquet tables.
* ``quarry.streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.3.0"
