"""Argument validation for the public entry points."""

from collections.abc import Collection


def check_type(name: str, value: object, *allowed_types: type) -> None:
    """Raise ``TypeError`` unless the value is an instance of one of the allowed types."""
    if not isinstance(value, allowed_types):
        expected = " or ".join(cls.__name__ for cls in allowed_types)
        raise TypeError(f"{name} must be {expected}, not {type(value).__name__}")


def check_choice(name: str, value: object, choices: Collection[str]) -> None:
    """Raise ``TypeError`` if the value is not a string, or ``ValueError`` if not in ``choices``."""
    check_type(name, value, str)
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}; got {value!r}")
