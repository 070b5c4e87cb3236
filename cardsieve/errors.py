"""User-facing input validation errors, raised before any expensive work starts."""


class SchemaError(ValueError):
    """A required column is missing, or a column has an unsupported type."""


class DataError(ValueError):
    """A table's data is unsuitable for the requested analysis."""
