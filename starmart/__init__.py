"""starmart: a Spark-native sales and plan star schema.

The package turns raw sales-line exports and a yearly sales plan into a
validated star schema (five dimensions, two facts), and answers the business
questions a sales dashboard asks of it: totals, growth, year-over-year change,
rankings, shares, and plan accuracy under any combination of slicers.

Everything runs as Spark DataFrame plans, so the same code serves a laptop and
a large cluster.  Sub-packages:

* ``functions`` - column expressions (white-space trimming, half-even money
  rounding, strict date parsing, calendar attributes, safe division).
* ``sources``   - declared schemas, raw readers, the CSV star writer/reader.
* ``operators`` - generic DataFrame operators (first-row de-duplication,
  gap-free sequential keys, rule chains).
* ``plans``     - the sales jobs: cleaning, the star model, validation,
  profiling, measures and reports, full and incremental loads.
* ``streaming`` - the sales-line stream loader and its daily totals.
"""

__version__ = "0.1.0"
