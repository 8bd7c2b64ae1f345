"""Custom exceptions raised by Starsift."""


class StarsiftError(Exception):
    """Base class for all Starsift exceptions."""


class MissingInputError(StarsiftError):
    """A required file, directory or table is missing or only partially written."""


class MissingColumnsError(StarsiftError):
    """A table is missing columns required by an operator."""


class NotConvergedError(StarsiftError):
    """An algorithm reached its iteration limit before converging to the requested tolerance."""
