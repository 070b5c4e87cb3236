"""Row-level building blocks: SQL expressions and the NumPy helpers that run inside tasks."""
