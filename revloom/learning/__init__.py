"""Scoring, segmentation, forecasting and spend response models, fitted with Spark ML and SQL aggregates."""
