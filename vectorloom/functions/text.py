"""Column expressions over corpus text: the model input string and hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings that a CSV reader would turn into missing values; the profile counts them.
PLACEHOLDERS = ["NA", "N/A", "null", "None", "nan"]

# Characters treated as white space when a value is checked for being blank.
BLANK_PATTERN = "^[ \\t\\n\\r\\f\\u000B]+$"


def clean_field(c: Column, null_text: str = "nan") -> Column:
    """One field of the model input: a null becomes ``null_text``, every line feed one space."""
    return F.replace(F.coalesce(c, F.lit(null_text)), F.lit("\n"), F.lit(" "))


def model_input(title: Column, text: Column, null_text: str = "nan") -> Column:
    """The exact string sent to the model: cleaned title, one space, cleaned text.

    Only U+000A is replaced; carriage returns, tabs, repeated and edge spaces, case and Unicode
    form are kept as found.
    """
    return F.concat(clean_field(title, null_text), F.lit(" "), clean_field(text, null_text))


def seeded_md5(seed: int | str, key: Column) -> Column:
    """Lowercase hex md5 of ``"<seed>:<key>"``: the repeatable sort key of splits and samples."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def char_length(c: Column) -> Column:
    """Length in characters (code points)."""
    return F.char_length(c)
