"""salesmart: sales analytics marts as Spark DataFrame jobs.

Raw order, customer, territory and product tables are cleansed, joined into a
line-grain star schema and rolled up into sales, product, customer,
territory, channel and market-basket marts, with data-quality checks before
publishing.  Everything is built from built-in Spark SQL expressions.
"""

__version__ = "0.1.0"
