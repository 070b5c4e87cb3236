"""Batch jobs that validate their input, chain operators, and publish tables and a report."""
