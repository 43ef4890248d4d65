"""Errors raised by table checks, storage and staging."""


class SchemaMismatchError(ValueError):
    """A DataFrame's columns differ from a kind's schema in name, order or type."""


class MissingKindTagError(FileNotFoundError):
    """A stored table carries no kind tag."""


class KindMismatchError(TypeError):
    """A stored table was recorded as another kind than the one requested."""


class StageMismatchError(ValueError):
    """A staged scan holds another set of source files than the one requested."""

    def __init__(self, missing, extra, message: str | None = None):
        self.missing = sorted(missing)
        self.extra = sorted(extra)
        super().__init__(
            message or f"stage does not match the requested files: missing={self.missing} extra={self.extra}"
        )
