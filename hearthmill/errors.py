"""Exceptions caused by invalid input or configuration rather than by a bug in the library."""


class InputError(ValueError):
    """Raised when an input is missing, lacks required columns, or is otherwise invalid."""


class ConvergenceError(RuntimeError):
    """Raised when an algorithm hits its iteration limit before converging. Increase the limit."""
