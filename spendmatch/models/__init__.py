"""Forecasting, estimation and segmentation models trained on delivery data and report runs."""
