"""Shelfwise: replenishment analytics for perishable goods on Apache Spark.

The library turns a daily store sales log and its catalogs into weekly
series, caps outliers, forecasts weekly demand and replays a weekly ordering
rule with first-in-first-out stock and expiry, reporting what the rule would
have sold, wasted and earned for every store and product.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
