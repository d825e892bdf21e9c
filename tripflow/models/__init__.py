"""Forecasting, scoring, recommendation and retrieval models trained on ride history."""
