"""Next-day purchase forecasting on Spark.

From a log of user actions on items, an item catalog and a list of users whose
forecasts are wanted, the package audits the inputs, counts actions per hour
and day, builds trailing-day features and next-day labels for every
(user, item) pair, trains and evaluates logistic, forest and boosted-tree
models, and writes the pairs it expects to be bought the next day.

Every step is a Spark DataFrame plan or a ``pyspark.ml`` fit; nothing passes
whole tables through the driver.
"""

__version__ = "0.1.0"
