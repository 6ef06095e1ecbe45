"""Text normalisation for presenter names and product attributes.

Three spelling rules are in use:

* ``title_case`` – lower-case everything, then upper-case the first letter
  or digit after any non-alphanumeric character (and at the start). Spaces
  are kept as they are. ``'ruth delacroix-ames'`` becomes
  ``'Ruth Delacroix-Ames'``. Sales credit presenters under this rule.
* ``capwords`` – trim, collapse white-space runs to one space, then each
  space-separated word gets an upper-case first character and a lower-case
  rest. Show brands are normalised this way.
* upper case – brands and departments.

Every rule has a Spark column version (used on tables, runs in the JVM) and
a Python version (used on single request values, for example to name an
export file). Both follow the same definition.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word boundary for the title-case rule: right after any character that is
# neither a letter nor a digit.
_AFTER_NON_ALNUM = r"(?<=[^\p{L}\p{N}])"
# Any run of white space, Unicode-aware.
_WHITESPACE_RUN = r"(?U)\s+"

DIMENSIONS = ("show_brand", "brand", "department", "host")


def collapse_spaces(col: Column) -> Column:
    """Trim and collapse every white-space run to a single space."""
    return F.trim(F.regexp_replace(col, _WHITESPACE_RUN, " "))


def title_case(col: Column) -> Column:
    """Title case where any non-alphanumeric character ends a word."""
    pieces = F.split(F.lower(col), _AFTER_NON_ALNUM)
    capitalised = F.transform(
        pieces, lambda w: F.concat(F.upper(w.substr(1, 1)), w.substr(2, 1 << 30))
    )
    return F.array_join(capitalised, "")


def capwords(col: Column) -> Column:
    """Trim, collapse spaces, capitalise each space-separated word."""
    return F.initcap(collapse_spaces(col))


def normalise_attribute(dim: str, col: Column) -> Column:
    """Normal form of a stored showing attribute; empty results become null.

    ``show_brand`` uses capwords, ``brand`` and ``department`` upper case
    (spaces kept), ``host`` the title-case rule (spaces kept).
    """
    if dim == "show_brand":
        out = capwords(col)
    elif dim in ("brand", "department"):
        out = F.upper(col)
    elif dim == "host":
        out = title_case(col)
    else:
        raise ValueError(f"unknown dimension {dim!r}")
    return F.nullif(out, F.lit(""))


def normalise_request(dim: str, col: Column) -> Column:
    """Normal form of a requested value, compared with stored score values.

    Like ``normalise_attribute`` but a requested presenter is also trimmed
    and has its spaces collapsed before title-casing, so that a padded
    request still finds the stored name.
    """
    if dim == "host":
        return F.nullif(title_case(collapse_spaces(col)), F.lit(""))
    return normalise_attribute(dim, col)


# --- Python versions for single values ------------------------------------

def _is_alnum(ch: str) -> bool:
    return ch.isalpha() or ch.isnumeric()


def title_case_py(value: str | None) -> str | None:
    if value is None:
        return None
    out = []
    boundary = True
    for ch in value.lower():
        out.append(ch.upper() if boundary else ch)
        boundary = not _is_alnum(ch)
    return "".join(out)


def capwords_py(value: str | None) -> str | None:
    if value is None:
        return None
    words = re.split(r"\s+", value.strip())
    return " ".join(w[:1].upper() + w[1:].lower() for w in words if w)


def normalise_attribute_py(dim: str, value: str | None) -> str | None:
    if value is None:
        return None
    if dim == "show_brand":
        out = capwords_py(value)
    elif dim in ("brand", "department"):
        out = value.upper()
    elif dim == "host":
        out = title_case_py(value)
    else:
        raise ValueError(f"unknown dimension {dim!r}")
    return out or None


def normalise_request_py(dim: str, value: str | None) -> str | None:
    if value is None:
        return None
    if dim == "host":
        return title_case_py(" ".join(value.split())) or None
    return normalise_attribute_py(dim, value)
