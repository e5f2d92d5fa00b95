"""shopflow: commerce and inventory analytics as Spark DataFrame jobs.

The package turns the raw extracts of an online merchandise shop (catalogue,
stock, stock movements, orders, outbound logistics) into stock ledgers,
bill-of-materials demand, SKU health worklists, range extracts, table profiles,
sales summaries and weekly product trends.

Layout:

* ``functions``  column expressions: local business days, rounding, JSON reads.
* ``sources``    declared table schemas, table-set readers, file loaders, sinks.
* ``operators``  reusable relational building blocks (id de-duplication,
  typed conditional sums, the chain rule, anchored balances).
* ``plans``      the pipelines, one module per family, each ending in job
  functions of ``(spark, base_dir)`` that read a folder of tables.
* ``streaming``  Structured Streaming versions of the movement rollups.
"""

__version__ = "0.1.0"
