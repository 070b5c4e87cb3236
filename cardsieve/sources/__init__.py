"""Utilities for reading input datasets and publishing results."""
