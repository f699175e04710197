"""Reusable transformations of ordered sensor data that stay parallel even when a single run is very large."""
