"""String expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder for nulls in a surrogate key. Keys already stored elsewhere depend on this value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including the tabs and non-breaking spaces that `trim` leaves."""
    # Fast path: trimming by a character set is slow, and checking the first and last byte skips it for most values.
    ends_with_visible_ascii = F.substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    return F.when(
        _starts_with_visible_ascii(text) & ends_with_visible_ascii, text
    ).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or whitespace-only."""
    return text.isNull() | ~(
        _starts_with_visible_ascii(text) | text.rlike(r"\P{IsWhite_Space}")
    )


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")


def title_case(text: Column) -> Column:
    """Capitalize each alphanumeric token: `d'alu-MIR` becomes `D'Alu-Mir`.

    `initcap` only treats spaces as word boundaries.
    """
    tokens = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"))

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A[\p{L}\p{N}]"), capitalized).otherwise(token)

    return F.array_join(F.transform(tokens, capitalize), "")


def surrogate_key(*parts: Column) -> Column:
    """Return a deterministic key: the MD5 hex digest of the values cast to strings and joined with hyphens."""
    string_parts = [
        F.coalesce(part.cast("string"), F.lit(NULL_KEY_PART)) for part in parts
    ]
    return F.md5(F.concat_ws("-", *string_parts))
