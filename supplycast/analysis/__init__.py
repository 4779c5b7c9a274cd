"""Descriptive statistics for raw tables, delivery history and forecast values."""
