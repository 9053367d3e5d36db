"""Utilities for reading inputs, writing outputs and persisting intermediate results to shared storage."""
