"""Column expressions that cut text into tokens and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's \s is ASCII-only, so the classes are named explicitly,
# including U+0085 and U+00A0).
_WHITE = r"[\p{IsWhite_Space}]+"
# Unicode punctuation (general categories P*) at either end of a piece.
_EDGE_PUNCT = r"^\p{P}+|\p{P}+$"


def space_tokens(line: Column) -> Column:
    """Pieces between single U+0020 characters: k spaces give k + 1 tokens, so leading,
    trailing and doubled spaces and the empty line give empty tokens."""
    return F.split(line, " ", -1)


def normalized_words(text: Column) -> Column:
    """Lower-cased words: split on runs of Unicode white space, edge punctuation
    stripped, empty pieces dropped."""
    pieces = F.split(F.lower(text), _WHITE, -1)
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, _EDGE_PUNCT, ""))
    return F.filter(stripped, lambda p: F.length(p) > 0)
