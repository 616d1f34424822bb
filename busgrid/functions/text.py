"""Small text and value normalisations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab and line breaks, which may surround a value in a document.
WHITE_SPACE = " \t\n\v\f\r"

_DURATION = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d*)?S)?)?$"


def nullif_blank(c: Column) -> Column:
    """Null for an empty or all-blank string, else the text without surrounding white space."""
    t = F.trim(c, F.lit(WHITE_SPACE))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def clean_list(arr: Column) -> Column:
    """One entry per element present: absent elements dropped, empty ones null."""
    return F.transform(
        F.filter(F.coalesce(arr, F.array().cast("array<string>")), lambda x: x.isNotNull()),
        lambda x: nullif_blank(x),
    )


def element_texts(inner_xml: Column, name: str) -> Column:
    """Texts of the elements called ``name`` at any depth of an element's inner XML, in document order."""
    tag = rf"(?:[\w.\-]+:)?{name}"
    return F.regexp_extract_all(inner_xml, F.lit(rf"(?s)<{tag}(?:\s[^>]*)?>(.*?)</{tag}>"), 1)


def run_seconds(duration: Column) -> Column:
    """An ISO-8601 duration such as 'PT10M30S' in whole seconds; null if unreadable."""
    d = F.trim(duration, F.lit(WHITE_SPACE))
    # Days, hours, minutes and seconds in one match. The zeros in front make absent ones
    # numbers too: casts of empty text raise an error inside, which costs more than all the rest.
    parts = F.split(F.regexp_replace(d, _DURATION, "0$1,0$2,0$3,0$4"), ",")
    units = F.array(*[F.lit(seconds).cast("bigint") for seconds in (86400, 3600, 60, 1)])
    none = F.lit(0).cast("bigint")
    seconds = F.zip_with(parts, units, lambda n, unit: F.coalesce(n.try_cast("bigint"), none) * unit)
    return F.when(d.rlike(_DURATION), F.aggregate(seconds, none, lambda total, x: total + x))


def iso_date(text: Column) -> Column:
    """A 'yyyy-mm-dd' date; null for anything else, including impossible dates."""
    t = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), t.try_cast("date"))


def file_name_of(path: Column, member: Column) -> Column:
    """The text after the last '/' of the archive member, else of the path."""
    return F.substring_index(F.coalesce(member, path), "/", -1)
