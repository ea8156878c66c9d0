"""Marketplace analytics on Spark.

Customer RFM segmentation, seller scorecards, next-period purchase labels,
training sets and model comparison over raw marketplace extracts (accounts,
orders, order lines, payments, reviews, merchants, products, categories and
zip coordinates), all expressed as Spark DataFrame plans.

Subpackages:

* ``sources``   - declared schemas, table readers, CSV lookup reader, raw load
* ``functions`` - Column builders: dates, money, quartile scores, hashing
* ``operators`` - DataFrame -> DataFrame building blocks and result queries
* ``models``    - MLlib training, scoring and metrics for the purchase label
* ``plans``     - whole jobs that read, compute and write
* ``streaming`` - incremental (micro-batch and merge) versions of the aggregates
"""

__version__ = "0.1.0"
