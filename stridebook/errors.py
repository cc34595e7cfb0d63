"""Exceptions for problems that the user running the jobs can fix."""


class StridebookError(Exception):
    """Base class for errors that the CLI prints without a stack trace."""


class InputError(StridebookError):
    """A required table or folder is missing, empty or not in the expected format."""


class ConfigurationError(StridebookError):
    """A parameter, option or Spark setting is invalid."""
