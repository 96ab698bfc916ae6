"""Segmentation, prediction, recommendation and scoring jobs based on order history."""
