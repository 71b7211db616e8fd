"""brewlake: a Spark-native medallion engine for landed JSON source records.

Raw source records land in a replayable bronze layer, are typed and deduplicated
into silver against a dataset contract, counted into gold, checked for quality,
and summarised into run events.  Serving, monitoring and alerting queries read
the stored layers.  Every data-sized step is a Spark DataFrame operation; only
one-row results (counts, verdicts) ever reach the Spark driver.
"""

__version__ = "0.1.0"
