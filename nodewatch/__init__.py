"""nodewatch: Spark-native detection of malicious nodes in sensor-network telemetry.

The package ingests and archives JSON sensor readings, prepares and rebalances
labelled data, selects features, trains and compares tree ensembles and small
neural networks, scores streams with the promoted model, reports detection
quality over count windows and retrains when the data drifts.  Every pass over
rows is a Spark job; the driver only ever holds small statistics.
"""

__all__ = ["schema"]
