"""payguard: payment-fraud detection on Spark.

The same DataFrame transforms serve batch tables and Structured Streaming:
parse broker messages, score them with amount/channel/country rules and
account-history rules, cleanse and enrich them into silver, aggregate them
into gold, check data quality, and train and serve a fraud model.
"""

__version__ = "0.1.0"
