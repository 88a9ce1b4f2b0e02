"""Text column expressions: trimming, word pieces and the kept-word rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word piece is a maximal run of ASCII letters, ASCII digits and underscore. Every other
# character (accented letters, apostrophes, curly quotes, dashes, tabs, carriage returns) is a
# separator, so "café" yields "caf" and "isn't" yields "isn" and "t".
WORD_PIECE = "[A-Za-z0-9_]+"

# A kept word: ASCII letters only. Pieces holding a digit or underscore are dropped whole.
ALL_LETTERS = "^[A-Za-z]+$"

# Characters at or below U+0020 (controls and space), removed at both ends by `strip_control`.
CONTROL_OR_SPACE = "[\\x00-\\x20]"


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020 (tabs, CR, LF, spaces)."""
    return F.regexp_replace(col, f"^{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+$", "")


def word_pieces(text: Column) -> Column:
    """Array of the word pieces of `text`, in order; null text gives null (no pieces)."""
    return F.regexp_extract_all(text, F.lit(WORD_PIECE), 0)


def kept_word_pieces(text: Column, min_len: int) -> Column:
    """Array of only the kept pieces: whole pieces of letters, at least `min_len` long.

    One regular expression does tokenizing and filtering at once, so no row is generated for a
    piece that is dropped anyway. The look-arounds make sure a run of letters is a whole piece
    and not part of a piece holding digits or underscores.
    """
    pattern = f"(?<![A-Za-z0-9_])[A-Za-z]{{{int(min_len)},}}(?![A-Za-z0-9_])"
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def is_kept_word(token: Column, min_len: int) -> Column:
    """True for a piece of ASCII letters only with length >= min_len."""
    return token.rlike(ALL_LETTERS) & (F.length(token) >= F.lit(int(min_len)))
