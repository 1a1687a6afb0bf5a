"""Errors that stop a job before it publishes anything."""


class OutlayError(Exception):
    """Base class for errors raised explicitly by this library."""


class DataQualityError(OutlayError):
    """The data failed a quality check that blocks publishing."""


class OutputFolderError(OutlayError):
    """An output folder is not in the state the job requires."""


class ConfigurationError(OutlayError):
    """A required session setting is missing, or the job received an unknown setting."""
