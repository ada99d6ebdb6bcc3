"""Library exceptions. A failed quality gate is reported as a result rather than raised."""


class TillbookError(Exception):
    """Base class of every error raised by the library."""


class MissingFeedsError(TillbookError):
    """A delivery has no file for one or more feeds."""


class UnreadableFilesError(TillbookError):
    """Source files are empty, malformed or missing a column."""


class MissingColumnsError(TillbookError):
    """A table is missing columns declared in its schema."""


class TooManyColumnsError(TillbookError):
    """Files without a declared schema exceed the limit on distinct column names."""


class DuplicateKeyError(TillbookError):
    """A lookup table has duplicate join keys, so joining it would multiply rows."""


class ConstraintError(TillbookError):
    """The tables being loaded violate the data model's constraints."""


class ExportMismatchError(TillbookError):
    """A CSV export does not match the shape of its source table."""


class UnexpectedFilesError(TillbookError):
    """A folder about to be overwritten contains files other than the job's previous output."""


class ReconciliationError(TillbookError):
    """Two outputs of a job do not reconcile."""


class InvalidCheckError(TillbookError):
    """A checks file contains an invalid check definition."""


class InvalidRatesError(TillbookError):
    """An exchange rate table is incomplete or has conflicting entries."""
