"""Unicode-aware trimming and capitalisation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that upstream sources use for missing values, trimmed and lowercased.
PLACEHOLDERS = ("", "n/a", "null", "none")

# A new word starts after whitespace or ASCII punctuation, but not inside names such as D'ul.
_WORD_DELIMITERS = r"\p{IsWhite_Space}" + "".join(
    f"\\{char}" for char in string.punctuation if char not in "'`="
)


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in `trim` only strips spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_placeholder(text: ColumnOrName) -> Column:
    return F.lower(trim(text)).isin(*PLACEHOLDERS)


def null_if_any(text: ColumnOrName, *placeholders: str) -> Column:
    text = as_column(text)
    return F.when(~text.isin(*placeholders), text)


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each word.

    Spark's `initcap` is faster but misses words after a hyphen or slash, so it is only used for strings made up
    of ASCII letters and spaces.
    """

    def capitalise(word: Column) -> Column:
        initial = F.substring(word, 1, 1)
        # Lowercase the whole word because a letter's lowercase form can depend on its neighbours.
        return F.concat(
            F.upper(initial), F.substr(F.lower(word), F.length(F.lower(initial)) + 1)
        )

    words = F.regexp_extract_all(text, F.lit(f"(?s)(?=.)[^{_WORD_DELIMITERS}]*.?"), 0)
    can_use_initcap = as_column(text).rlike(r"\A[A-Za-z ]*+\z")
    return F.when(can_use_initcap, F.initcap(text)).otherwise(
        F.array_join(F.transform(words, capitalise), "")
    )
