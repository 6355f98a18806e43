"""Whole jobs assembled from operators: the feature pipeline, its stages and reports."""
