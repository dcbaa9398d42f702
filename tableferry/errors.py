"""Exceptions raised by the library. Each leaves the target unchanged."""


class FerryError(Exception):
    """Base class for all exceptions in this module."""


class OptionError(FerryError, ValueError):
    """An option is missing, is out of range or conflicts with another option."""


class SchemaMismatchError(FerryError):
    """Two schemas are incompatible."""


class PartitionNotFoundError(FerryError):
    """No partition matches the given name or pattern."""


class PartitionMismatchError(FerryError):
    """Rows do not belong to the partition being loaded."""


class TargetExistsError(FerryError):
    """The table or directory to be created already exists."""


class TargetNotEmptyError(FerryError):
    """The target of an initial load already contains rows."""


class RejectLimitExceededError(FerryError):
    """A load rejected more rows than its error limit allows."""


class RowCountMismatchError(FerryError):
    """The number of rows received differs from the number sent."""
