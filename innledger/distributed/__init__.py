"""Joins, windows and sequential processing that stay parallel under heavy key skew."""
