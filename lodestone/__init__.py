"""lodestone: Spark jobs that turn raw logs, mail, text, catalog files and
product data into typed tables and analyses.

Sub-packages:

- ``functions``: reusable column expressions (parsing rules, hashing, URL and
  address helpers). Everything there stays inside Spark's JVM expressions.
- ``sources``: parsers from raw text rows (lines, whole files, blocks) to
  typed DataFrames, plus file readers.
- ``sinks``: writers (delimited text, sharded index, sequence file, catalog
  tables, cell snapshots).
- ``operators``: the analyses, as functions from DataFrames to DataFrames.
- ``streaming``: Structured Streaming versions of ingestion, the hourly
  histogram and ad allocation.
- ``plans``: end-to-end jobs that read the named input tables under a base
  folder and run one analysis, writing any side outputs it promises.
"""

__all__ = ["functions", "sources", "sinks", "operators", "streaming", "plans"]
