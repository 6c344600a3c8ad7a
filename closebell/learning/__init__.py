"""Model specs, training examples, fitting, scoring and the model store."""
