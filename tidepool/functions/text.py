"""Text functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_token(text: Column, sep: str = " ") -> Column:
    """Text before the first ``sep``: the whole text if none, '' if it starts with one."""
    return F.substring_index(text, sep, 1)


def capitalize_segments(text: Column, sep: str = "_") -> Column:
    """Upper-case the first character of every ``sep``-separated segment.

    Other characters are left as they are and empty segments stay empty, so
    leading, doubled and trailing separators survive: ``aB_cd`` gives ``AB_Cd``
    and ``a__b`` gives ``A__B``. Null stays null.
    """
    pattern = "\\Q" + sep + "\\E"
    parts = F.split(text, pattern, -1)
    capped = F.transform(
        parts, lambda s: F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 2147483647))
    )
    return F.array_join(capped, sep)


def capitalize_segments_py(value: str, sep: str = "_") -> str:
    """Plain-Python twin of :func:`capitalize_segments`, for user-function jobs."""
    return sep.join(part[:1].upper() + part[1:] for part in value.split(sep))


def money_amount(text: Column) -> Column:
    """The first run of ASCII digits as a whole number; null when there is none.

    No currency conversion: ``$ 250000`` gives 250000 and ``$ 1,200`` gives 1.
    """
    digits = F.regexp_extract(text, "[0-9]+", 0)
    return F.when(digits != "", digits).try_cast("long")


def lowercase(text: Column) -> Column:
    """Lower-case by Unicode rules, independent of the machine's locale."""
    return F.lower(text)


def prettify_name(name: str) -> str:
    """``birth_name`` becomes ``Birth name``: '_' to blank, first letter upper."""
    spaced = name.replace("_", " ")
    return spaced[:1].upper() + spaced[1:]
