"""Text column helpers: trimming, placeholders, names, slugs, export guards.

Every helper returns a ``Column`` built from Spark's own string functions, so
it runs inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, NEL, no-break space, ogham space, en quad .. hair
# space, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space.  As a plain string (for trim and
# translate, which need no regex) and as a Java regex class.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE = (
    "[\\t\\n\\x0B\\f\\r \\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Text that spreadsheets and pandas write for "no value"; compared exactly.
PLACEHOLDERS = ("", "nan", "None")

# First characters that make a spreadsheet treat a cell as a formula.
FORMULA_LEAD = "^[=+@\\t\\r]"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only ASCII)."""
    return F.btrim(as_col(c), F.lit(WHITE_SPACE_CHARS))


def collapse_space(c: Column | str) -> Column:
    """Trim, then turn each inner run of white space into one space."""
    return F.regexp_replace(strip_space(c), f"{WHITE_SPACE}+", " ")


def null_placeholders(c: Column | str) -> Column:
    """Exactly '', 'nan' or 'None' become null; everything else is kept."""
    col = as_col(c)
    return F.when(col.isin(*PLACEHOLDERS), F.lit(None).cast("string")).otherwise(col)


def clean_text(c: Column | str) -> Column:
    """Trim white space, then null out empty text and placeholders."""
    return null_placeholders(strip_space(c))


def slug(c: Column | str) -> Column:
    """Lower-case, every non letter/digit character to '_', outer '_' removed."""
    replaced = F.regexp_replace(as_col(c), "[^\\p{L}\\p{N}]", "_")
    return F.lower(F.regexp_replace(replaced, "^_+|_+$", ""))


def formula_guard(c: Column | str) -> Column:
    """Prefix an apostrophe to text a spreadsheet would run as a formula."""
    col = as_col(c)
    return F.when(col.rlike(FORMULA_LEAD), F.concat(F.lit("'"), col)).otherwise(col)


def clean_header(c: Column | str) -> Column:
    """Header text trimmed and collapsed; blank, null or 'nan' becomes 'Unnamed'."""
    name = collapse_space(c)
    return F.when(name.isNull() | (name == "") | (F.lower(name) == "nan"), F.lit("Unnamed")).otherwise(
        name
    )


def truncate(c: Column | str, length: int) -> Column:
    """First ``length`` characters (not bytes)."""
    return F.substring(as_col(c), 1, length)
