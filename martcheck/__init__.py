"""martcheck: build a banking data mart on Spark and reconcile it against its sources.

The library is organised by what each part does:

* ``functions`` -- column expressions (strict date parsing, seeded draws, row rendering).
* ``sources``   -- readers: delimited text held as lines, check-suite files, the catalog.
* ``operators`` -- reusable DataFrame operators: reconciliation checks, positional numbering,
  skew-tolerant outer joins.
* ``plans``     -- named jobs over the bank tables (the mart, data-quality reports, suites,
  sample generators, sinks).
* ``streaming`` -- Structured Streaming jobs that keep results current as transfers arrive.

Every function takes the caller's ``SparkSession`` or DataFrames and returns DataFrames; nothing
is collected except verdict rows and table metadata.
"""

__version__ = "0.1.0"
