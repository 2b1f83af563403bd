"""Exceptions that callers can handle."""


class FormgridError(Exception):
    """Base class for this package's exceptions."""


class SchemaError(FormgridError):
    """An input is missing a column declared in its schema."""


class NullFieldError(FormgridError):
    """A report row has a null in a required field."""


class LimitError(FormgridError):
    """A size limit, such as the maximum report width, was exceeded."""


class ExtractError(FormgridError):
    """A source database could not be fully extracted."""


class ScriptError(FormgridError):
    """A stored SQL script cannot be executed as written."""
