"""Genetic search for feature selection and hyperparameter tuning."""
