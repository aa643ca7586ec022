"""Column expressions that tokenize and clean text.

The tokenizers differ on purpose and are not interchangeable:

* ``whitespace_tokens``: runs of anything that is not Unicode whitespace.
* ``space_tokens``: every single U+0020 splits; empty pieces are kept.
* ``word_tokens``: lower-cased runs of Unicode letters, digits and underscore.
* ``clean_tokens`` / ``clean_space_tokens``: delete everything outside an
  alphabet, digits and ASCII whitespace, then split.

All are JVM-side regular expressions, so they stay inside whole-stage codegen.
Patterns are Java regex syntax.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.split() sees it: tab to carriage return,
# the four information separators U+001C-U+001F, NEL U+0085 and every space,
# line and paragraph separator (category Z, which includes U+00A0).
WHITESPACE_CLASS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"
NON_WHITESPACE_RUN = f"[^{WHITESPACE_CLASS}]+"

# A word for the frequency reports: letters, digits (all Unicode number
# categories) and underscore.
WORD_RUN = r"[\p{L}\p{N}_]+"

# Letters a word may start with in the Czech reports: a-z plus ě š č ř ž ý á í
# é ú ů (ď, ť, ň and ó are not part of it).
CZECH_LETTERS = "abcdefghijklmnopqrstuvwxyzěščřžýáíéúů"
ASCII_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _class_escape(chars: str) -> str:
    """Escape characters for use inside a Java regex character class."""
    return "".join("\\" + ch if ch in "\\^-[]&" else ch for ch in chars)


def whitespace_tokens(s: Column | str) -> Column:
    """Maximal runs of non-whitespace characters; never an empty token."""
    return F.regexp_extract_all(_col(s), F.lit(NON_WHITESPACE_RUN), 0)


def whitespace_token_count(s: Column | str) -> Column:
    """Number of ``whitespace_tokens`` without building the array."""
    return F.regexp_count(_col(s), F.lit(NON_WHITESPACE_RUN))


def whitespace_token_chars(s: Column | str) -> Column:
    """Total code points of all ``whitespace_tokens`` of ``s``."""
    return F.length(F.regexp_replace(_col(s), WHITESPACE_RUN, ""))


def space_tokens(s: Column | str) -> Column:
    """Split at every single space, keeping empty pieces ('' gives [''])."""
    return F.split(_col(s), " ", -1)


def word_tokens(s: Column | str) -> Column:
    """Lower-cased runs of Unicode letters, digits and underscore."""
    return F.regexp_extract_all(F.lower(_col(s)), F.lit(WORD_RUN), 0)


def clean_text(s: Column | str, alphabet: str = CZECH_LETTERS) -> Column:
    """Lower-case, then delete every character other than the alphabet,
    the digits 0-9 and ASCII whitespace."""
    keep = _class_escape(alphabet) + r"0-9\t\n\x{0B}\f\r "
    return F.regexp_replace(F.lower(_col(s)), f"[^{keep}]", "")


def clean_tokens(s: Column | str, alphabet: str = CZECH_LETTERS) -> Column:
    """``clean_text`` split at ASCII whitespace runs, empty words dropped."""
    return F.regexp_extract_all(clean_text(s, alphabet), F.lit(r"[^\t\n\x{0B}\f\r ]+"), 0)


def clean_space_tokens(s: Column | str, alphabet: str = CZECH_LETTERS) -> Column:
    """``clean_text`` split at every single space, empty pieces kept."""
    return F.split(clean_text(s, alphabet), " ", -1)


def initials(s: Column | str, alphabet: str = ASCII_LETTERS) -> Column:
    """First characters of the lower-cased whitespace tokens that lie in the
    alphabet; other tokens are dropped."""
    firsts = F.regexp_extract_all(
        F.lower(_col(s)), F.lit(f"(?<![^{WHITESPACE_CLASS}])[^{WHITESPACE_CLASS}]"), 0
    )
    allowed = F.lit(list(alphabet))
    return F.filter(firsts, lambda ch: F.array_contains(allowed, ch))


def ascii_only(s: Column | str) -> Column:
    """Delete every non-ASCII character; no transliteration."""
    return F.regexp_replace(_col(s), r"[^\x{00}-\x{7F}]", "")


def literal_count(s: Column | str, text: str) -> Column:
    """Non-overlapping occurrences of a literal substring."""
    return F.regexp_count(_col(s), F.lit(r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"))


def match_count(s: Column | str, pattern: str) -> Column:
    """Non-overlapping matches of a Java regular expression."""
    return F.regexp_count(_col(s), F.lit(pattern))


def any_substring(s: Column | str, keywords: list[str] | tuple[str, ...]) -> Column:
    """1 when any keyword occurs in ``s`` as a case-sensitive substring."""
    col = _col(s)
    cond = F.lit(False)
    for k in keywords:
        cond = cond | F.contains(col, F.lit(k))
    return F.when(cond, 1).otherwise(0)


def topic_flag(s: Column | str, keywords: list[str] | tuple[str, ...]) -> Column:
    """1 if any keyword occurs in ``s`` (case-sensitive, no word boundary)."""
    return any_substring(s, keywords)


def first_integer(s: Column | str) -> Column:
    """First run of ASCII digits as a long, null when there is none."""
    digits = F.regexp_extract(_col(s), r"[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("bigint"))
