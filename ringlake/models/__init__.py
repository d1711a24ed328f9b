"""Spark ML scoring, segmentation and forecasting models trained on the silver datasets."""
