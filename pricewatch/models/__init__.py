"""Models trained on the data. Training is deterministic and runs as Spark aggregations."""
