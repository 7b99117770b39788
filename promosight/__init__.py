"""promosight: retail promotion analytics on Spark.

Measures how much revenue depends on discounts and what that costs in margin,
finds the customer groups and products that rarely buy at full price, tracks how
repeated campaigns lose conversion while their discounts deepen, and trains a
Spark MLlib model that scores each customer's reliance on discounts.

Every analysis is a function from DataFrames to a DataFrame; the job functions
in :mod:`promosight.plans` wire them to tables stored in a data folder.
"""

__version__ = "0.1.0"
