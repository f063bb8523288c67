"""orderlake: a PySpark batch and streaming engine for an order lake.

Landed order messages, customer exports and product catalogs are typed,
merged into current tables, joined into sales facts, reported on and used to
train a large-order classifier. Every step is a DataFrame function that
Spark plans and runs; only scalars and model coefficients reach the driver.
"""

__version__ = "0.1.0"
