"""orderlake: marketplace order analytics on Spark.

Loads the marketplace's exports into a raw text layer, types and
de-duplicates them into staging tables, builds sales marts over delivered
orders, and evaluates reusable data-quality checks, all as DataFrame
operations that Spark plans and distributes.
"""

__version__ = "0.1.0"
