"""Forecasting, segmentation, scoring and recommendation models trained on order data."""
