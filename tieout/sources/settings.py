"""Validate settings before reading any data. Errors include setting names but never values."""


def require_non_blank(kind: str, **settings: object) -> None:
    """Raise ValueError if any setting is None or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise ValueError(f"missing {kind} settings: {', '.join(missing)}")


def require_integers(**settings: object) -> None:
    """Raise ValueError if any setting is not an integer."""
    invalid = [name for name, value in settings.items() if type(value) is not int]
    if invalid:
        raise ValueError(f"not an integer: {', '.join(invalid)}")
