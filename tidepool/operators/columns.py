"""Column selection, checking and renaming."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import prettify_name


def col(name: str) -> Column:
    """A top-level column by its exact name, even with dots, blanks or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


class MissingColumnError(ValueError):
    """A job was asked for a column the DataFrame does not have."""


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise :class:`MissingColumnError` naming any column ``df`` lacks.

    Names are compared case-sensitively, and only the schema is consulted, so
    no data is read.
    """
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnError(
            f"column(s) {', '.join(repr(m) for m in missing)} not found; "
            f"available: {', '.join(df.columns)}"
        )


def checked(
    df: DataFrame,
    names: Iterable[str],
    build: Callable[[], DataFrame],
    empty: Callable[[], DataFrame] | None = None,
    on_missing: str = "raise",
) -> DataFrame:
    """Run ``build`` if ``df`` has every column in ``names``.

    With ``on_missing="empty"`` a missing column gives a warning and the
    result of ``empty`` instead of an error.
    """
    try:
        require_columns(df, *names)
    except MissingColumnError:
        if on_missing == "empty" and empty is not None:
            warnings.warn(f"missing column among {list(names)}; returning an empty result")
            return empty()
        raise
    return build()


def prettify_columns(df: DataFrame) -> DataFrame:
    """Rename every column ``a_b`` to ``A b``; raise if two names collide."""
    new = [prettify_name(c) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"prettified column names collide: {new}")
    return df.toDF(*new)

