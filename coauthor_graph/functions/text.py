"""Text rules as Spark column expressions.

All of these are built-in expressions, so they stay inside whole-stage
codegen. The one exception is Unicode NFC folding in :func:`name_key`, which
Spark SQL has no built-in for; it runs as an Arrow-batched pandas UDF and is
meant to be applied to distinct names, not to every byline element.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker that precedes the paper id in an entry URL.
ABS_MARKER = "/abs/"

# Runs of characters that are neither Unicode letters nor digits; the search
# normalisation turns each run into one space.
NON_WORD_RUN = r"[^\p{L}\p{N}]+"


def paper_id(entry_id: Column | str) -> Column:
    """Text after the last ``/abs/`` of the entry URL, or all of it.

    ``substring_index`` with a negative count returns everything after the
    last delimiter, and the whole string when the delimiter is absent; NULL
    stays NULL. The version suffix and old-style slashes are kept.
    """
    col = F.col(entry_id) if isinstance(entry_id, str) else entry_id
    return F.substring_index(col, ABS_MARKER, -1)


def search_norm(text: Column | str) -> Column:
    """Lower-case, replace each run of non-letters/digits by a space, pad with spaces."""
    col = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(col), NON_WORD_RUN, " "), F.lit(" "))


def search_term(term: str) -> Column:
    """The normalised search term, trimmed and padded with one space on each side."""
    return F.concat(F.lit(" "), F.trim(search_norm(F.lit(term))), F.lit(" "))


def text_matches(text: Column | str, term: str) -> Column:
    """True when the normalised text holds the term as whole, consecutive words.

    NULL text gives NULL, which ``where`` treats as a non-match.
    """
    return F.instr(search_norm(text), search_term(term)) > 0


def any_name_matches(names: Column | str, term: str) -> Column:
    """True when a single element of a name array matches the term."""
    col = F.col(names) if isinstance(names, str) else names
    padded = search_term(term)
    return F.coalesce(
        F.exists(col, lambda n: F.instr(search_norm(n), padded) > 0), F.lit(False)
    )


def fold_name(name: str | None) -> str | None:
    """NFC form, lower case, white-space runs collapsed to one space, trimmed."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def _make_name_key_udf():
    # Built as a closure so that it is shipped to Python workers by value and
    # runs even where this package is not installed on the executors.
    def fold(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda s: None if s is None else " ".join(ud.normalize("NFC", s).lower().split()))

    return F.pandas_udf(fold, T.StringType())


def name_key(name: Column | str) -> Column:
    """Spelling-insensitive key of an author name (see :func:`fold_name`).

    Spark SQL has no Unicode normalisation built in, so this is an
    Arrow-batched pandas UDF; apply it to distinct names.
    """
    col = F.col(name) if isinstance(name, str) else name
    return _make_name_key_udf()(col)
