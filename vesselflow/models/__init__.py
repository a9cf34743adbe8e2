"""Machine learning models: the speed anomaly detector, its model registry, and the draft estimator."""
