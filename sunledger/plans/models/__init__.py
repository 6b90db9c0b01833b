"""Forecasting, segmentation, risk scoring and anomaly detection."""
