"""Column expressions for reading numbers and names out of free text.

Every rule lives in exactly one helper so that all jobs (batch, streaming,
CSV ingest) read a field the same way.  All helpers are built-in Spark
expressions: they stay inside whole-stage code generation and never call
Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field values that mean "missing" in the raw exports (the default
# missing-value list of the CSV reader the collector's files were made for),
# plus the empty string.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# The same list without the empty string, for quality reports that count
# empty text separately from NA tokens.
NA_WORDS = NA_TOKENS[1:]

# Unicode white space as Python's str.strip() removes it: the ASCII controls
# TAB..CR and FS..US, space, NEL, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR SPACE,
# LINE and PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE and the
# ideographic space U+3000.  Written with \x{..} escapes, which both Java's
# regex engine and RE2 accept.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
BLANK_PATTERN = rf"\A{WHITESPACE_CLASS}*\z"
# The same characters as a plain list, for trimming without a regex.
WHITESPACE_CHARS = (
    "".join(chr(c) for c in range(0x09, 0x0E)) + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional point and
# digits (or a point and digits) and an optional exponent.  Spark's cast
# alone would also accept suffixes such as "8.5d" or words such as "Infinity".
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Publication year: 19xx or 20xx anywhere in the text, ASCII digits only.
YEAR_PATTERN = r"(19|20)[0-9]{2}"
# Price: the first run of digits, optionally followed by a point and digits.
PRICE_PATTERN = r"[0-9]+\.?[0-9]*"
# Vote count: the first run of digits.
DIGITS_PATTERN = r"[0-9]+"

# The site's placeholder for an unknown author ("unknown").
UNKNOWN_AUTHOR = "未知"

FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str) -> Column:
    """NULL when the whole field is empty or an NA token; case matters."""
    c = _col(c)
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_na_word(c: Column | str) -> Column:
    """True when the whole field is an NA token other than the empty string."""
    return _col(c).isin(*NA_WORDS)


def ustrip(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (like Python's strip).

    ``btrim`` with an explicit character set: no regex per value.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL text that is empty or only white space."""
    return ustrip(c) == ""


def ascii_digits(c: Column | str) -> Column:
    """Map full-width digits U+FF10..U+FF19 to ASCII digits."""
    return F.translate(_col(c), FULLWIDTH_DIGITS, ASCII_DIGITS)


def parse_number(c: Column | str) -> Column:
    """Stripped text wholly in plain number form, as a double; else NULL."""
    s = ustrip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def rating_value(c: Column | str) -> Column:
    """Rating text as a double; NULL when unreadable."""
    return parse_number(c)


def truncated_number(c: Column | str) -> Column:
    """Number text cut to a whole number; NULL when unreadable or beyond 64 bits.

    Digits before the point are read as they stand, because a double would
    change whole numbers above 2^53; only exponents go through a double.
    """
    s = ustrip(c)
    whole = F.regexp_extract(s, r"\A([+-]?[0-9]+)(\.[0-9]*)?\z", 1)
    return F.when(whole != "", whole.try_cast("bigint")).otherwise(parse_number(c).try_cast("bigint"))


def vote_count(c: Column | str) -> Column:
    """Vote text as a whole number, truncated toward zero; 0 when unreadable.

    Readable means the stripped text is a plain number; thousands
    separators, words and values beyond 64 bits give 0.
    """
    return F.coalesce(truncated_number(c), F.lit(0).cast("bigint"))


def year_from_text(c: Column | str) -> Column:
    """First 19xx/20xx in the text, as an int; NULL if none."""
    m = F.regexp_extract(_col(c), YEAR_PATTERN, 0)
    return F.nullif(m, F.lit("")).try_cast("int")


def price_from_text(c: Column | str) -> Column:
    """First unsigned decimal after removing ASCII commas; NULL if none."""
    cleaned = ascii_digits(F.regexp_replace(_col(c), ",", ""))
    m = F.regexp_extract(cleaned, PRICE_PATTERN, 0)
    return F.nullif(m, F.lit("")).try_cast("double")


def votes_text_digits(c: Column | str) -> Column:
    """First run of digits (full-width digits count) as text; '' if none."""
    return F.regexp_extract(ascii_digits(F.coalesce(_col(c), F.lit(""))), DIGITS_PATTERN, 0)


def author_name(c: Column | str, unknown: str = UNKNOWN_AUTHOR) -> Column:
    """Author stripped of white space; NULL when missing, blank or unknown.

    ``unknown`` is the site's placeholder for an unknown author.
    """
    s = ustrip(c)
    return F.when((s != "") & (s != unknown), s)


def percent_encode_path(c: Column | str) -> Column:
    """Percent-encode UTF-8 bytes, keeping A-Z a-z 0-9 _ . - ~ and '/'.

    Spark's ``url_encode`` follows HTML form encoding (space as '+', '*'
    kept, '~' and '/' encoded); four replacements turn it into path
    encoding.  A literal '+' is already encoded as %2B by then.
    """
    e = F.url_encode(_col(c))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    e = F.replace(e, F.lit("%2F"), F.lit("/"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))
