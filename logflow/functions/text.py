"""String helpers with the exact tokenisation rules the jobs rely on."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a log field: space, tab, CR and LF.
FIELD_PAD = " \t\r\n"


def strip_field(col: Column) -> Column:
    """Trim spaces, tabs, CR and LF from both ends (``trim`` alone only removes
    spaces)."""
    return F.btrim(col, F.lit(FIELD_PAD))


def drop_one_trailing_cr(col: Column) -> Column:
    return F.regexp_replace(col, "\r\\z", "")


def split_tokens(col: Column, sep: str = ",") -> Column:
    """Split on a literal separator and drop trailing empty tokens only.

    ``'a,,b,,'`` gives ``[a, '', b]``, ``''`` gives ``['']`` and ``',,'`` gives
    ``[]``: the rule of Java's ``String.split`` that the producers of these
    lines follow. Inner empty tokens, spaces and case are kept.
    """
    esc = re.escape(sep)
    stripped = F.regexp_replace(col, f"({esc})+\\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def line_tokens(line: Column, sep: str = ",") -> Column:
    """Tokens of a dropped text line: one trailing CR removed, then
    :func:`split_tokens`."""
    return split_tokens(drop_one_trailing_cr(line), sep)
