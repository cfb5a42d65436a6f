"""Forecasting models and their tuning, explanation and prediction workflows."""
