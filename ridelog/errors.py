"""Library exceptions. Catch the base class ``ProcessingError`` to handle all of them."""


class ProcessingError(Exception):
    """Ride data could not be processed."""


class ValidationError(ProcessingError):
    """The input failed validation before any data was written."""


class TableExistsError(ProcessingError):
    """The target table of a write in ``error`` mode already exists."""


class UnknownStageError(ProcessingError, ValueError):
    """The job has no stage with the given name."""


class StageError(ProcessingError):
    """A job stage failed. ``stage`` is the stage name and ``__cause__`` is the original exception."""

    def __init__(self, stage: str, reason: str):
        super().__init__(stage, reason)
        self.stage = stage
        self.reason = reason

    def __str__(self) -> str:
        return f"{self.stage} stage failed: {self.reason}"
