"""Fitted forecasting models."""
