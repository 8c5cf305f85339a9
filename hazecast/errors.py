"""Exceptions for job failures that callers may want to handle separately."""


class HazecastError(Exception):
    """Base class for this package's exceptions."""


class MissingInputError(HazecastError):
    """Raised when a required table, column, report or model is missing."""


class ModelTooLargeError(HazecastError):
    """Raised when a tree model has too many nodes to be loaded and sent to the executors."""
