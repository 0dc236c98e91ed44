"""Attendance models: risk scoring, imputation, segmentation, forecasting and anomaly detection."""
