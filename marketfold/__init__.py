"""Market data on Spark.

Landed exchange responses and trade archives become typed, deduplicated,
day-partitioned tables; audits, as-of lookups, reconciliations and indicators
run over every symbol at once with the DataFrame API.

Layout:

* ``sources``   -- decoders for landed responses, archive lines, symbol lists, Feather files
* ``functions`` -- column expressions for times, numbers and flags
* ``operators`` -- DataFrame -> DataFrame building blocks (dedup, bars, VWAP, RSI, as-of, audits,
                 order-book and funding summaries, ...)
* ``sinks``     -- writers: day partitions, upserts, compaction, CSV / Feather export
* ``streaming`` -- Structured Streaming forms of the incremental loads
* ``plans``     -- named jobs that read a table folder and return the result
"""

__version__ = "0.1.0"
