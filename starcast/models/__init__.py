"""Prediction models, feature selection and hyperparameter tuning."""
