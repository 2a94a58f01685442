"""Transaction risk scoring on Spark.

Profile and weight labelled card transactions, encode features, train and
tune a class-weighted random forest, evaluate it with distributed metrics,
and score transaction events in batch or as a stream with risk tiers,
recommended actions and per-window metrics.
"""

__version__ = "0.1.0"
