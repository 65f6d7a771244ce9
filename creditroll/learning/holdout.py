"""Train/test split and the result type shared by all models."""

from typing import NamedTuple

from pyspark.sql import DataFrame

_HOLDOUT_MODULUS = 5


class ModelResult(NamedTuple):
    """A model's predictions and its evaluation metrics on the holdout set."""

    predictions: DataFrame
    quality: dict[str, float | int | None]


def is_held_out(id_col: str) -> str:
    """Return a SQL predicate that selects test rows.

    Splitting by ID is deterministic and keeps all rows of a page or session in the same split.
    """
    return f"{id_col} % {_HOLDOUT_MODULUS} = 0"
