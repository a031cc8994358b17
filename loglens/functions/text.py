"""String helpers shared by the parsers.

All helpers return Spark Columns, so they run inside whole-stage codegen on the
executors and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control character used to join captured groups. A line that already holds
# it has it read as U+FFFD, so the split below can never misalign.
_SEP = "\u0001"


def regex_parts(text: Column, pattern: str, n: int) -> Column:
    """Match an anchored ``pattern`` once and return its groups as one array.

    ``regexp_extract`` re-runs the whole regular expression for every group it
    returns, so a nine-group grammar would scan each line nine times. Instead
    the line is rewritten in a single ``regexp_replace`` into its groups, each
    preceded by a control character, and split once. A match gives
    ``['', g1, .., gn]`` (groups that did not take part are ``''``); no match
    gives ``[text]``. Read groups with :func:`part` and :func:`parts_matched`.

    The array should be materialised as a column of its own (one ``select``)
    before its groups are read, so the expression runs once per row.
    """
    safe = F.replace(text, F.lit(_SEP), F.lit("\ufffd"))
    replacement = _SEP + _SEP.join(f"${i}" for i in range(1, n + 1))
    return F.split(F.regexp_replace(safe, "(?s)" + pattern + ".*", replacement), _SEP, -1)


def part(parts: Column, i: int) -> Column:
    """Group ``i`` (from 1) of :func:`regex_parts`; NULL when the pattern did not match."""
    return F.get(parts, i)


def parts_matched(parts: Column) -> Column:
    """True when the :func:`regex_parts` array comes from a match."""
    return F.size(parts) > 1


def leading_digits(text: Column) -> Column:
    """The run of ASCII digits that starts ``text`` ('' when there is none)."""
    return F.regexp_extract(text, r"^(\d+)", 1)


def digits_to_int(digits: Column, dtype: str = "int") -> Column:
    """Digits (possibly empty) as a number; 0 when empty, missing or too large."""
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast(dtype), F.lit(0).cast(dtype))


def leading_int(text: Column, dtype: str = "int") -> Column:
    """Numeric prefix of ``text`` as a number, 0 when there is none."""
    return digits_to_int(leading_digits(text), dtype)


def empty_to_null(text: Column) -> Column:
    """'' becomes NULL; other values pass through."""
    return F.nullif(text, F.lit(""))


def head(text: Column, n: int) -> Column:
    """The first ``n`` characters of ``text``, '' for NULL (C's ``%.Ns``)."""
    return F.substring(F.coalesce(text, F.lit("")), 1, n)


def contains_any(text: Column, needles: list[str]) -> Column:
    """True when ``text`` contains one of ``needles`` (exact case)."""
    cond = F.lit(False)
    for needle in needles:
        cond = cond | text.contains(needle)
    return cond


def fold_case(text: Column) -> Column:
    """Lower-cases ``text`` so that comparing it ignores ASCII case and nothing else.

    Unicode lower-casing turns exactly two non-ASCII characters into ASCII
    letters (U+0130 and U+212A, which become 'i' and 'k'); they are replaced by
    U+FFFD first, so no keyword can match through them. NULL becomes ''.
    Materialise the result as a column when several rules test it.
    """
    safe = F.coalesce(text, F.lit(""))
    for char in ("\u0130", "\u212a"):
        safe = F.replace(safe, F.lit(char), F.lit("\ufffd"))
    return F.lower(safe)


def icontains_any(folded: Column, needles: list[str]) -> Column:
    """True when the :func:`fold_case` text contains one of ``needles``, ignoring ASCII case."""
    return contains_any(folded, [n.lower() for n in needles])
