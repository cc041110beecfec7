"""Imputation, anomaly detection and forecasting models for the register."""
