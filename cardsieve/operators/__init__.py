"""Reusable DataFrame operators. They take column names as arguments and write no output."""
