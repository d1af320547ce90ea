"""Column expressions for parsing raw CSV records with RFC 4180 quoting.

`from_csv` is unsuitable here: it silently repairs malformed quoting, doesn't distinguish records with missing
fields from those with extra fields, and drops some control characters from free text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, keeping match time linear in the length of a comment field.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|[^",\r\n]*+)'


def is_well_quoted(record: Column) -> Column:
    """Return whether all quotes and line breaks in the record are inside properly quoted fields."""
    no_special_chars = ~(
        record.contains('"') | record.contains("\n") | record.contains("\r")
    )
    return no_special_chars | record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def split_fields(record: Column) -> Column:
    """Split a properly quoted record into fields, preserving any enclosing quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Remove a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def opens_quoted_field(line: Column) -> Column:
    """Return whether this could be the first line of a multiline record."""
    return line.contains('"') & line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def continues_quoted_field(line: Column) -> Column:
    """Return whether this could be a middle line of a multiline record."""
    reopen_pattern = rf'",(?:{_FIELD},)*+"{_QUOTED_TEXT}'
    return ~line.contains('"') | line.rlike(rf"\A{_QUOTED_TEXT}(?:{reopen_pattern})?\z")


def closes_quoted_field(line: Column) -> Column:
    """Return whether this could be the last line of a multiline record."""
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def leaves_field_open(line: Column) -> Column:
    """Return whether the line has an unterminated quoted field, ignoring any quotes embedded in that field."""
    return opens_quoted_field(line) | line.contains('"') & line.rlike(
        r'(?:\A|,)"(?:[^"]|"(?!,|\r?\z))*+\z'
    )


def comma_count(line: Column) -> Column:
    """Count the commas in a line, including those inside quotes."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))


def is_complete_record(line: Column, num_fields: int) -> Column:
    """Return whether the line is a complete, properly quoted record with exactly `num_fields` fields."""
    matches_record = line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\r?\z")
    return F.when(line.contains('"'), matches_record).otherwise(
        comma_count(line) == num_fields - 1
    )
