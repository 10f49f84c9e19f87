"""Parsers for the text people type into spreadsheet cells.

Money, percentages, yes/no flags, plain numbers and dates in the mixed formats
of uploaded sheets.  Every parser is a null-safe ``Column`` expression: a value
that does not read cleanly gives null instead of raising, so the same code is
correct under ANSI mode and never needs a Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetlens.functions.text import WHITE_SPACE_CHARS, as_col, strip_space

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = "^[+-]?[0-9]+(\\.[0-9]+)?$"

# Currency symbols and the thousands separator dropped before reading money.
MONEY_SYMBOLS = "$€£₹¥,"

# Yes/no words (compared trimmed and lower-cased).
TRUE_WORDS = ("true", "yes", "y", "1")
FALSE_WORDS = ("false", "no", "n", "0")
BOOL_WORDS = TRUE_WORDS + FALSE_WORDS

# Role detection patterns: percent text and money text (matched against
# the whole value, surrounding white space allowed).
PERCENT_PATTERN = "^\\s*-?\\d+(\\.\\d+)?\\s*%\\s*$"
CURRENCY_PATTERN = "^\\s*[$€£₹¥]?\\s*-?(\\d{1,3}(,\\d{3})*|\\d+)(\\.\\d+)?\\s*$"


def read_plain_number(c: Column | str) -> Column:
    """Text that is exactly a plain decimal number, as double; else null."""
    col = as_col(c)
    return F.when(col.rlike(PLAIN_NUMBER), col.try_cast("double"))


def parse_money(c: Column | str) -> Column:
    """'$1,234.50', ' £ 12 ', '€3' -> number; placeholders and junk -> null."""
    stripped = F.translate(as_col(c), MONEY_SYMBOLS + WHITE_SPACE_CHARS, "")
    return read_plain_number(stripped)


def parse_percent(c: Column | str) -> Column:
    """'23.4%', '23 %', '23.4' -> 0.234; '#DIV/0!', 'n/a' -> null."""
    return read_plain_number(strip_space(F.translate(as_col(c), "%", ""))) / F.lit(100.0)


def parse_bool(c: Column | str) -> Column:
    """true/yes/y/1 -> true, false/no/n/0 -> false (trimmed, any case); else null."""
    words = F.create_map(*[x for w in TRUE_WORDS for x in (F.lit(w), F.lit(True))],
                         *[x for w in FALSE_WORDS for x in (F.lit(w), F.lit(False))])
    return F.try_element_at(words, F.lower(strip_space(c)))


def finite(c: Column | str) -> Column:
    """NaN and +/-Infinity become null; finite doubles and null are kept."""
    col = as_col(c)
    bad = F.isnan(col) | col.isin(float("inf"), float("-inf"))
    return F.when(bad, F.lit(None).cast("double")).otherwise(col)


@dataclass(frozen=True)
class DateFormat:
    """A date/time layout: its pattern name, a whole-text regex and field groups."""

    name: str
    regex: str
    year: int
    month: int
    day: int
    hour: int | None = None
    minute: int | None = None
    second: int | None = None

    def parse(self, c: Column | str) -> Column:
        """The text as ``timestamp_ntz`` when it is a real date/time in this layout."""
        col = as_col(c)
        if self.hour is None:
            # Date-only layouts: the strict date parser rejects impossible dates.
            return F.when(col.rlike(self.regex), F.try_to_date(col, self.name).cast("timestamp_ntz"))

        def part(group: int | None) -> Column:
            if group is None:
                return F.lit(0)
            return F.regexp_extract(col, self.regex, group).cast("int")

        built = F.try_make_timestamp_ntz(
            part(self.year), part(self.month), part(self.day),
            part(self.hour), part(self.minute), part(self.second),
        )
        return F.when(col.rlike(self.regex), built)


# Date layouts of uploaded sheets, in the order they are tried.
DATE_FORMATS = (
    DateFormat("yyyy-MM-dd", "^([0-9]{4})-([0-9]{2})-([0-9]{2})$", 1, 2, 3),
    DateFormat(
        "yyyy-MM-dd HH:mm:ss",
        "^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$",
        1, 2, 3, 4, 5, 6,
    ),
    DateFormat("MM/dd/yyyy", "^([0-9]{2})/([0-9]{2})/([0-9]{4})$", 3, 1, 2),
    DateFormat("dd.MM.yyyy", "^([0-9]{2})\\.([0-9]{2})\\.([0-9]{4})$", 3, 2, 1),
)


def parse_date_text(text: Column | str, formats: tuple[DateFormat, ...] = DATE_FORMATS) -> Column:
    """Already trimmed text read in the first layout that matches it as a real date/time.

    Pass a column reference: the text is tested against every layout.
    """
    return F.coalesce(*[fmt.parse(text) for fmt in formats])


def parse_date(c: Column | str, formats: tuple[DateFormat, ...] = DATE_FORMATS) -> Column:
    """Text trimmed, then read in the first layout that matches it as a real date/time."""
    return parse_date_text(strip_space(c), formats)


def month_key(c: Column | str) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(as_col(c), "yyyy-MM")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month as a date."""
    return F.trunc(F.to_date(as_col(c)), "month")


def whole_days(later: Column | str, earlier: Column | str) -> Column:
    """floor((later - earlier) in seconds / 86400) for timestamp_ntz values."""
    micros = F.timestamp_diff("MICROSECOND", as_col(earlier), as_col(later))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
