"""Forecasting models and post-processing: calibration, blending, shrinkage and evaluation."""
