"""Utilities for scaling joins, windows and iterative jobs to large, skewed data."""
