"""Shared helpers for corpus operators."""
