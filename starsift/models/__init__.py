"""Rating models, with hyperparameter tuning and evaluation utilities."""
