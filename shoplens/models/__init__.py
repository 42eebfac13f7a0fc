"""Machine learning models: features, training, scoring and evaluation."""
