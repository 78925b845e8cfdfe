"""Input features, training, persistence and explainability for payment models."""
