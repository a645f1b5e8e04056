"""Exceptions raised when a job's input or output fails validation."""


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


class DataQualityError(RuntimeError):
    """Raised when a job's output fails a named data quality check."""

    def __init__(self, check: str, violations: int):
        super().__init__(f"check '{check}' failed with {violations} violation(s)")
        self.check = check
        self.violations = violations


def require_no_violations(**violations: int) -> None:
    """Raise `DataQualityError` for the first check with a nonzero violation count."""
    for check, count in violations.items():
        if count:
            raise DataQualityError(check, count)
