"""Recommendation, churn, upgrade, segmentation and forecast models trained on warehouse data."""
