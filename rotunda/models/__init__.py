"""Machine learning models, each trained on Spark and evaluated on held-out data."""
