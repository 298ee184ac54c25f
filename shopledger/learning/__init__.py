"""Models trained on the history tables. Versioning allows point-in-time correct training data."""
