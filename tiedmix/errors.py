"""Exception types raised by this library."""

NO_VALID_ROWS_MESSAGE = (
    "no usable rows: no vector has the right length and only finite numbers"
)


class MixtureError(Exception):
    """Base class for all tiedmix exceptions."""


class ArgumentError(MixtureError, ValueError):
    """An argument is out of range or refers to something that does not exist."""


class InvalidModelError(MixtureError, ValueError):
    """A model is missing, ambiguous or not a valid Gaussian mixture."""


class TrainingError(MixtureError, RuntimeError):
    """The data cannot support the fit: no rows, an empty component or a singular covariance."""
