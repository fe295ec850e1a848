"""Parsing of date part lists stored as text, e.g. "['2024', '3', '28', '7', '30']"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT = r"^[+-]?[0-9]+$"


def date_list_elements(text: Column) -> Column:
    """The single-quoted elements of list text, in order."""
    return F.regexp_extract_all(text, F.lit(r"'([^']*)'"), 1)


def date_numbers(parts: Column) -> Column:
    """Year, month, day, hour and minute from 3, 4 or 5 date parts; null for any other count.

    A 'null' element counts as 0 and so does a fifth element that is not an integer. Any other
    non-integer element gives null. The parts are read in one array expression: written out for each
    part, the generated code of a query grows beyond what Java compiles, and runs many times slower.
    """

    def number(part: Column, i: Column) -> Column:
        return F.when(part.rlike(_INT), part.try_cast("int")).when((i == 4) | (part == "null"), F.lit(0))

    return F.when(F.size(parts).between(3, 5), F.concat(F.transform(parts, number), F.array(F.lit(0), F.lit(0))))


def timestamp_from_parts(parts: Column) -> Column:
    """Timestamp from date parts (see :func:`date_numbers`); null for an impossible date."""
    return _timestamp(date_numbers(parts))


def _timestamp(numbers: Column) -> Column:
    return F.try_make_timestamp_ntz(*[F.get(numbers, i) for i in range(5)], F.lit(0))


def parse_date_list(text: Column) -> Column:
    """Timestamp for list text (see :func:`timestamp_from_parts`)."""
    return timestamp_from_parts(date_list_elements(text))


def with_parsed_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each list-text column by its timestamp, splitting every text only once."""
    split = df.withColumns({f"_{c}_parts": date_list_elements(F.col(c)) for c in columns})
    numbers = split.withColumns({f"_{c}_parts": date_numbers(F.col(f"_{c}_parts")) for c in columns})
    parsed = numbers.withColumns({c: _timestamp(F.col(f"_{c}_parts")) for c in columns})
    return parsed.drop(*[f"_{c}_parts" for c in columns])
