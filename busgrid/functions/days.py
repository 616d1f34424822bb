"""Operating-day labels.

Day sets arrive as the inner XML of elements such as ``DaysOfWeek``; the data is
the *names* of the child elements, in document order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from busgrid.functions.text import bound

# The seven plain weekday tags, Monday first; runs of days never wrap to Monday.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# An opening or empty-element tag, with an optional namespace prefix.
_TAG = r"<(?:[A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*)"


def child_tags(inner_xml: Column) -> Column:
    """Names of the elements found in an inner-XML string, in document order.

    Null or empty input gives an empty array. Closing tags are not matched.
    """
    return F.coalesce(F.regexp_extract_all(inner_xml, F.lit(_TAG), 1), F.array().cast("array<string>"))


def _week() -> Column:
    return F.array(*[F.lit(d) for d in WEEKDAYS])


def weekday_label(tags: Column) -> Column:
    """Label the plain weekdays among ``tags``.

    No weekday gives 'Other', one its name, a run of two or more consecutive
    days 'First-Last', and any other set each day followed by ','. Compound tags
    such as 'MondayToFriday' are ignored.
    """
    week = _week()
    found = F.transform(F.filter(tags, lambda t: F.array_contains(week, t)), lambda t: F.array_position(week, t))
    return bound(F.array_sort(F.array_distinct(found)), _label_of_days)


def _label_of_days(idx: Column) -> Column:
    week = _week()
    n = F.size(idx)
    first = F.element_at(week, F.element_at(idx, 1).cast("int"))
    last = F.element_at(week, F.element_at(idx, -1).cast("int"))
    listed = F.concat(F.array_join(F.transform(idx, lambda i: F.element_at(week, i.cast("int"))), ","), F.lit(","))
    return (
        F.when(n == 0, F.lit("Other"))
        .when(n == 1, first)
        .when(F.element_at(idx, -1) - F.element_at(idx, 1) == n - 1, F.concat(first, F.lit("-"), last))
        .otherwise(listed)
    )


def has_weekday(tags: Column) -> Column:
    week = _week()
    return F.exists(tags, lambda t: F.array_contains(week, t))


def journey_day_label(profile: Column, service_profile: Column) -> Column:
    """Day label of one journey from its effective operating profile.

    ``profile`` is the journey's own profile, else its service's; the service's
    profile is needed to tell a missing service profile apart.
    """
    week_tags = child_tags(profile["RegularDayType"]["DaysOfWeek"])
    holiday_tags = child_tags(profile["BankHolidayOperation"]["DaysOfOperation"])
    return bound(
        bound(week_tags, lambda tags: F.when(F.size(tags) > 0, tags).otherwise(holiday_tags)),
        lambda tags: F.when(has_weekday(tags), weekday_label(tags))
        .when(F.size(tags) > 0, F.array_join(tags, ", "))
        .when(
            profile["BankHolidayOperation"].isNotNull(),
            F.when(service_profile.isNull(), F.lit("Error: Check File")),
        )
        .otherwise(F.lit("Days Not Found")),
    )


def day_masks() -> dict[str, int]:
    """The days each weekday tag stands for, as bits, Monday lowest.

    Besides the seven days these are spans such as 'MondayToFriday', 'Weekend',
    and 'NotMonday' and its like, which stand for the other six days.
    """
    every = (1 << 7) - 1
    masks = {"Weekend": 0b1100000}
    for i, day in enumerate(WEEKDAYS):
        masks |= {day: 1 << i, f"Not{day}": every & ~(1 << i)}
        masks |= {f"{day}To{WEEKDAYS[j]}": (2 << j) - (1 << i) for j in range(i + 1, 7)}
    return masks


def weekday_mask(tags: Column) -> Column:
    """The weekdays that ``tags`` name together, as bits, Monday lowest; unknown tags add none."""
    masks = F.create_map(*[F.lit(x) for pair in day_masks().items() for x in pair])
    return F.aggregate(tags, F.lit(0), lambda days, tag: days.bitwiseOR(F.coalesce(F.try_element_at(masks, tag), F.lit(0))))


def runs_on(label: Column, day: str) -> Column:
    """Whether a day label ('Monday-Friday', 'Monday,Wednesday,', 'MondayToSaturday') covers ``day``."""
    tags = F.split(F.replace(label, F.lit("-"), F.lit("To")), ", *")
    return F.coalesce(weekday_mask(tags).bitwiseAND(day_masks()[day]) != 0, F.lit(False))
