"""User-facing errors that can be fixed without reading a stack trace."""


class PlaytideError(Exception):
    """Base class for errors that the CLI prints as one-line messages."""


class MissingInputError(PlaytideError):
    """An input file, directory or upstream job output does not exist."""


class SchemaMismatchError(PlaytideError):
    """A required input column is missing or has the wrong type."""


class MissingConfigError(PlaytideError):
    """A session config with no safe default is not set."""
