"""Exceptions raised by migration jobs."""


class MigrationError(RuntimeError):
    """A legacy table holds data that the target schema cannot accept."""
