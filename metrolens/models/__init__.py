"""Forecasting, classification and clustering models, fitted with Spark ML."""
