"""tally: word, log and keyed-number analytics on Spark DataFrames.

The package is organised by role:

* ``tally.functions`` - column expressions (tokenizers, strict parsers, formatters).
* ``tally.sources``   - readers with declared schemas for text files and tables.
* ``tally.operators`` - DataFrame -> DataFrame building blocks (counts, rankings,
  statistics, sketches, layout profiles).
* ``tally.sinks``     - text and store writers.
* ``tally.streaming`` - Structured Streaming jobs over arrival-time line streams.
* ``tally.plans``     - whole jobs over a folder of tables, one function per job.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
