"""Tolerant value lookup in JSON-like log lines.

Application logs are often cut off mid-record or carry unescaped quotes, and a
strict JSON parser returns nothing for such a line. Here a key is found by its
first ``"KEY":`` anywhere in the text (at any depth), whitespace is skipped, a
quoted value runs to the next quote (escaped or not, no unescaping) and a bare
value runs to the next comma or closing brace, trailing whitespace removed. An
unterminated string or an empty bare value counts as missing (NULL).

Lookup is two steps so the regular expression runs once per key:
:func:`json_raw` returns the value as written (with its quotes, '' when
missing); materialise it as a column, then :func:`json_value` strips the quotes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted value (kept with its quotes) or a bare value with trailing blanks left out.
_VALUE = r'\s*("[^"]*"|[^",}\s](?:[^,}]*[^,}\s])?)?'


def json_raw(text: Column, key: str, after: str | None = None) -> Column:
    """The value of the first ``"key":`` as written, quotes included; '' when missing.

    With ``after``, the search starts at the first occurrence of that marker
    (for example ``'"metadata"'``) and the key is looked up from there on.
    """
    prefix = "(?s)" + (re.escape(after) + ".*?" if after else "")
    return F.regexp_extract(text, prefix + '"' + re.escape(key) + '":' + _VALUE, 1)


def json_value(raw: Column) -> Column:
    """The value from :func:`json_raw` without its quotes; NULL when missing."""
    return (F.when(raw.startswith('"'), F.substring(raw, F.lit(2), F.length(raw) - 2))
            .when(raw != "", raw))


def json_field(text: Column, key: str) -> Column:
    """Value of the first ``"key":`` in ``text`` as a string, NULL when missing.

    A one-step convenience for single use; in a wide projection prefer
    materialising :func:`json_raw` first.
    """
    return json_value(json_raw(text, key))
