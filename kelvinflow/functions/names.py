"""Place-name normalisation.

A place name is title-cased by letter runs: every maximal run of Unicode
letters gets its first letter in title case and the rest in lower case, while
other characters stay as they are (``ylä-kurkela`` gives ``Ylä-Kurkela`` and
``o'marrow bay`` gives ``O'Marrow Bay``).  Leading and trailing white space,
tabs and no-break spaces included, is then removed.  The result does not
depend on the input's case or outer white space, and normalising twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_SPACE = r"(?U)^\s+|\s+$"
# Stand-in for a real space while word breaks are marked (a private-use character).
_SPACE_STAND_IN = "\ue000"


def title_by_letter_runs(text: Column) -> Column:
    """Title-case each maximal run of letters; leave other characters unchanged.

    ``initcap`` title-cases the first letter after a space and lower-cases
    the rest, so real spaces are set aside, a space is put after every
    non-letter that precedes a letter, ``initcap`` runs, and the marks are
    removed again - all in native, code-generated expressions.
    """
    hidden = F.translate(text, " ", _SPACE_STAND_IN)
    marked = F.regexp_replace(hidden, r"(\P{L})(?=\p{L})", "$1 ")
    cased = F.initcap(marked)
    return F.translate(F.regexp_replace(cased, " ", ""), _SPACE_STAND_IN, " ")


def strip_outer_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def normalize_city(raw: Column) -> Column:
    """Normalised place name; null stays null, blank text becomes the empty string."""
    return strip_outer_space(title_by_letter_runs(raw.cast("string")))
