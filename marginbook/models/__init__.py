"""Forecasting, scoring and estimation models trained on ledger data."""
