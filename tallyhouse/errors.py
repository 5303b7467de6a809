"""Exceptions raised by jobs. A missing source raises the built-in ``FileNotFoundError``."""


class DataError(Exception):
    """Base class for non-retryable failures caused by the data rather than the cluster."""


class EmptySourceError(DataError):
    """A source exists but contains no records."""


class SchemaDriftError(DataError):
    """Incoming files do not match the expected schema."""


class MalformedFileError(DataError):
    """A file has lines with invalid quoting or too many fields."""


class OutOfOrderError(DataError):
    """An order-dependent stream received records that precede those it has already processed."""


class VerificationError(DataError):
    """A table does not contain the expected data after a write."""


class ConstraintError(DataError):
    """Rows violate table constraints. ``violations`` maps each violated constraint to a row count."""

    def __init__(self, table: str, violations: dict[str, int]):
        details = "; ".join(
            f"{constraint}: {row_count} rows"
            for constraint, row_count in sorted(violations.items())
        )
        super().__init__(f"{table} refused the write ({details})")
        self.table = table
        self.violations = violations
