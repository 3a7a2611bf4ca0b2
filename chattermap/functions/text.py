"""Text cleaning and word splitting with built-in expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (category Zs).
SPACE_SEPARATORS = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)
# All white space: the control characters that count as such, line and paragraph breaks, and spaces.
WHITE_SPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85\u2028\u2029" + SPACE_SEPARATORS

# Contents of regex character classes. Java's \w and \s would cover ASCII only.
WORD_CLASS = r"\p{L}\p{N}_"
SPACE_CLASS = r"\p{Z}\t-\r\x1c-\x1f\x85"

# What cleaning deletes, in this order: links, mentions, and symbols other than basic punctuation.
LINK_PATTERN = f"http[^{SPACE_CLASS}]+"
MENTION_PATTERN = f"@[{WORD_CLASS}]+"
# The first inner class settles most characters by one table lookup.
SYMBOL_PATTERN = f"[^[{string.ascii_letters} .,?!][{WORD_CLASS}{SPACE_CLASS}]]"

WORD_PATTERN = f"[{WORD_CLASS}]+"
TOKEN_PATTERN = f"[^{SPACE_CLASS}]+"

# A cleaned text of at most this many code points says too little to embed.
MAX_NOISE_LENGTH = 10
# What an encoder is given in place of an empty text.
BLANK_TOKEN = "empty_text"


def clean_text(text: str) -> Column:
    """Drop links, mentions and symbols, lower-case the rest and strip its ends. Never null."""
    unlinked = F.regexp_replace(
        F.regexp_replace(text, LINK_PATTERN, ""), MENTION_PATTERN, ""
    )
    # Most texts hold neither, and a substring test is far cheaper than two regexes.
    may_link = F.expr(f"contains({text}, 'http') OR contains({text}, '@')")
    plain = F.when(may_link, unlinked).otherwise(F.expr(f"coalesce({text}, '')"))
    return F.btrim(
        F.lower(F.regexp_replace(plain, SYMBOL_PATTERN, "")), F.lit(WHITE_SPACE)
    )


def is_usable(cleaned_text: Column | str) -> Column:
    """Whether a cleaned text is long enough to embed."""
    return F.length(cleaned_text) > MAX_NOISE_LENGTH


def encoder_input(cleaned_text: str) -> Column:
    """A cleaned text, or the blank token if nothing is left of it."""
    return F.expr(f"IF({cleaned_text} != '', {cleaned_text}, '{BLANK_TOKEN}')")


def words(text: Column | str) -> Column:
    """The runs of letters, numbers and underscores in a text."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def tokens(text: Column | str) -> Column:
    """The pieces of a text between white space, punctuation attached. Null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
