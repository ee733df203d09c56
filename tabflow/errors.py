"""Exception types that callers may want to handle separately."""


class TooLargeError(ValueError):
    """A table that must be small, such as a form or a one-hot vocabulary, exceeds its size limit."""


class UntrainableDataError(ValueError):
    """A model cannot be trained on the current data. Training may succeed with more or corrected data."""


class ClassBalanceError(UntrainableDataError):
    """The classes have too few rows for the requested split, folds or fit."""


class ModelNotFoundError(LookupError):
    """A model or model version is missing or incomplete."""


class UnservableModelError(ValueError):
    """A model was trained on encoded categories and has no vocabularies for them, so it cannot score requests."""
