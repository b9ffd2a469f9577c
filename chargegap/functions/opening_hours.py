"""Reading opening hours such as "Mon-Fri 8am-6pm; Sat 9am-1pm; closed Sun" from lower-case text.

A text holds clauses, and a clause names spans of days and ranges of time. Hours of the week
count from 0, which starts on Monday at midnight local time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    substring_index,
    when,
)

DAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
HOURS_PER_WEEK = 24 * len(DAYS)

_DAY = f"(?:{'|'.join(DAYS)})"
_NAMED_DAYS = rf"\b{_DAY}(?:-{_DAY})?+\b"
_DAY_SPAN = rf"(?:{_NAMED_DAYS}|\bdaily\b)"
# Day abbreviations, Monday first. Only recognised in a day span or directly before a time.
_SHORT_DAYS = ("mo?", "tu", "we?", "th", "fr?", "sa", "su")
_ANY_DAY = f"(?:{'|'.join((*DAYS, *_SHORT_DAYS))})"
# Times in phrases about these topics are not the charger's opening hours.
_UNRELATED_TOPICS = (
    "hotline|help ?(?:line|desk)|support|assistance|customer (?:service|care)|security|surveillance"
    "|staffed|attendant|notice|advance|limit|max|maximum|within|up to"
)

# (pattern, replacement) pairs that normalise days and times. Daylight is assumed to be 6am-6pm.
_NORMALISATION_RULES = (
    (
        rf"\b({_DAY})(?:s|nes|rs?|ur)?(?:days?\b|\b(?:\.(?= ?(?:[-–—,:&\d]|to |thr|and )))?)",
        "$1",
    ),
    (r"(?<=\d)\s?([ap])(?:\.m\b\.?|m\b)", "$1m"),
    (r"(?<=\d)\.(?=[0-5]\d[ap]m)", ":"),
    (r"\b(?:with|but)\b", ";"),
    (rf"(?<![^,;.()\n])(?=[^,;.()\n]*?\b(?:{_UNRELATED_TOPICS})\b)[^,;.()\n]++", ";"),
    (r" ?(?:[-–—]|\b(?:to|through|thru|until|till)\b) ?", "-"),
    (
        r"\b(?:24\s?[/x]\s?7(?:/365)?|24[ -]?(?:hours?|hrs?|h)(?: (?:a|per) day)?"
        r"|all day|always open)\b",
        "0:00-24:00",
    ),
    *(
        (rf"\b(?:{keywords})(?=-)|(?<=-)(?:{keywords})\b", time_text)
        for keywords, time_text in (
            ("dawn|sunrise", "6am"),
            ("dusk|sunset", "6pm"),
            (r"(?:12\s?)?noon", "12pm"),
            (r"(?:12\s?)?midnight", "12am"),
        )
    ),
    (r"\b(?:every ?day|(?:7|seven) days(?: (?:a|per) week)?)\b", "daily"),
    (r"\bweekdays?\b", "mon-fri"),
    (r"\bweekends?\b", "sat-sun"),
    *(
        (
            rf"\b{abbreviation}(?=-{_ANY_DAY}\b|:? \d)|(?<=\b{_ANY_DAY}-){abbreviation}\b",
            day,
        )
        for abbreviation, day in zip(_SHORT_DAYS, DAYS)
    ),
    (r"\b(?:except|excluding|not on)\b", "; closed"),
)

_CLOCK_TIME = r"(?:2[0-4]|[01]?\d)(?::[0-5]\d)?+(?:[ap]m)?+"
# The end time must have minutes or am/pm, so that "bays 1-4" is not parsed as a time range.
_TIME_RANGE = rf"\b{_CLOCK_TIME}-(?=\d\d?(?::\d|[ap]m)){_CLOCK_TIME}\b"
_LIST_SEPARATOR = r" ?(?:, and|,|&|/|and) ?"
_TIME_LIST = rf"{_TIME_RANGE}(?:{_LIST_SEPARATOR}{_TIME_RANGE})*+"
_HOURS = rf"(?:\bclosed\b(?: (?:from )?{_TIME_LIST})?+|{_TIME_LIST})"
_DAYS_FIRST = (
    rf"{_DAY_SPAN}(?:{_LIST_SEPARATOR}{_DAY_SPAN})*+[ :,-]*+(?:open |from )*+{_HOURS}"
)
# After a comma, days followed by their own hours start a new clause.
_WITHOUT_HOURS = (
    rf"(?!{_DAY_SPAN}(?: ?(?:&|/|and) ?{_DAY_SPAN})*+[ :]++(?:open |from )*+{_HOURS})"
)
_HOURS_FIRST = (
    rf"{_HOURS}(?:(?:[ :]++(?:on )?|, *+{_WITHOUT_HOURS}){_DAY_SPAN}"
    rf"(?:{_LIST_SEPARATOR}{_WITHOUT_HOURS}{_DAY_SPAN})*+)?"
)
_PARTIAL_DAY_CLOSURE = rf"\bclosed (?:on )?{_DAY_SPAN} (?:from )?{_TIME_LIST}"
_CLAUSE = rf"({_DAYS_FIRST}|{_PARTIAL_DAY_CLOSURE}|{_HOURS_FIRST})"

_MONTH = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_SCHEDULE_WORDS = (
    rf"{_NAMED_DAYS}|\d(?:[ap]m|:\d\d)\b|\b(?:{_MONTH})[a-z]*+(?: \d\d?)?-(?:{_MONTH})"
    r"|\b(?:summer|winter|season(?:al)?|overnight|nights?|evenings?|lunch|other|alternate)\b"
    r"|\b[mtwfs][a-z]?-[mtwfs][a-z]?\b|\b(?:first|second|third|fourth|last|\d(?:st|nd|rd|th)) ;"
)
_RESTRICTED_ACCESS = (
    r"\b(?:guest|employee|staff|resident|tenant|member|fleet|customer|patron)s?(?: use)? only\b"
    r"|\bpermit (?:holders?|required|only)\b|\bnot (?:open |available )?(?:to (?:the )?)?public\b"
    r"|\b(?:no|closed to(?: the)?) public\b"
)


def is_restricted(text: Column) -> Column:
    """Return whether the text restricts access; private property may still allow public access."""
    mentions_public = text.rlike(r"\bpublic\b(?! holiday)")
    return text.rlike(_RESTRICTED_ACCESS) | (
        text.rlike(r"\bprivate\b") & ~mentions_public
    )


def normalise_hours_text(text: Column) -> Column:
    """Normalise the text to the canonical format that ``extract_clauses`` expects."""
    for pattern, replacement in _NORMALISATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    return text


def extract_clauses(normalised: Column) -> Column:
    """Extract all opening and closure clauses from the output of ``normalise_hours_text``.

    Return null if the remaining text mentions days, times or seasons, as it might override them.
    """
    # "Closed" without days or times refers to an exception, such as holidays or high wind.
    clauses = array_remove(regexp_extract_all(normalised, lit(_CLAUSE)), "closed")
    return when(
        ~regexp_replace(normalised, _CLAUSE, ";").rlike(_SCHEDULE_WORDS), clauses
    )


def applies_to_all_days(clause: Column) -> Column:
    """Return whether the clause names no specific days; day-specific clauses take precedence."""
    return ~clause.rlike(_NAMED_DAYS)


def is_closure(clause: Column) -> Column:
    """Return whether the clause specifies when the station is closed."""
    return clause.contains("closed")


def extract_day_spans(clause: Column) -> Column:
    """Extract the clause's days or day spans, defaulting to the whole week."""
    return _extract_all_or_default(clause, _NAMED_DAYS, "mon-sun")


def extract_time_ranges(clause: Column) -> Column:
    """Extract the clause's time ranges, defaulting to the whole day."""
    return _extract_all_or_default(clause, _TIME_RANGE, "0:00-24:00")


def expand_day_span(span: Column) -> Column:
    """Expand a span to day indices (Monday is 0); wrapping spans like "fri-mon" continue past 6."""
    first, last = (
        array_position(lit(list(DAYS)), day) - 1 for day in _split_range(span)
    )
    return sequence(first, first + pmod(last - first, len(DAYS)))


def parse_time_range(time_range: Column) -> tuple[Column, Column]:
    """Return the start and end in minutes after midnight; overnight ranges end past 24 hours."""
    start_text, end_text = _split_range(time_range)
    start = _parse_minute_of_day(start_text)
    end = _parse_minute_of_day(end_text)
    half_day = 12 * 60
    # In "1-5pm" the "pm" applies to both times, and "9:00-5:00" ends in the afternoon.
    infer_start_pm = (
        _is_ambiguous_time(start_text)
        & end_text.endswith("pm")
        & (start + half_day < end)
    )
    start = when(infer_start_pm, start + half_day).otherwise(start)
    infer_end_pm = (
        _is_ambiguous_time(end_text)
        & (start < half_day + 60)
        & (start < end + half_day)
    )
    return start, end + half_day * when(start < end, 0).when(infer_end_pm, 1).otherwise(
        2
    )


def _is_ambiguous_time(time_text: Column) -> Column:
    """Return whether a time has neither an am/pm suffix nor the four-digit 24-hour format."""
    return time_text.rlike(r"\A(?:[1-9](?::\d\d)?|1[01])\z")


def _parse_minute_of_day(time_text: Column) -> Column:
    hour = regexp_extract(time_text, r"\A(\d+)", 1).try_cast("int")
    minute = coalesce(regexp_extract(time_text, r":(\d\d)", 1).try_cast("int"), lit(0))
    hour = (
        when(time_text.endswith("am"), hour % 12)
        .when(time_text.endswith("pm"), hour % 12 + 12)
        .otherwise(hour)
    )
    return hour * 60 + minute


def _split_range(span: Column) -> tuple[Column, Column]:
    return substring_index(span, "-", 1), substring_index(span, "-", -1)


def _extract_all_or_default(text: Column, pattern: str, default: str) -> Column:
    matches = regexp_extract_all(text, lit(pattern), 0)
    return when(text.rlike(pattern), matches).otherwise(lit([default]))
