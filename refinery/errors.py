"""Exception types for failures that callers may want to handle separately."""


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class DataCheckError(RuntimeError):
    """Raised when data violates a job invariant, such as row count preservation or key uniqueness."""


class TableNotFoundError(FileNotFoundError):
    """Raised when a path contains no committed table version."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies a table before the current write commits."""
