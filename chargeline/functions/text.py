"""Text normalisation for place names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix words that registering-office names carry (regional transport office,
# unit office, regional transport authority); they are not part of the place.
OFFICE_STOP_WORDS = ("rto", "uo", "rta")

# Characters squeezed out of a matching key: space, tab, line feed, carriage
# return, form feed, vertical tab, comma and period.
KEY_SEPARATORS = r"[ \t\n\r\f\x0B,.]"


def lower_trim(c: Column) -> Column:
    """Unicode lower case, then leading/trailing U+0020 spaces removed."""
    return F.trim(F.lower(c))


def trim_spaces(c: Column) -> Column:
    """Leading and trailing U+0020 spaces removed; other white space stays."""
    return F.trim(c)


def whole_words_pattern(words) -> str:
    """Case-insensitive regex for any of ``words`` as a whole word, where a word
    is bounded by characters that are not letters, digits or underscore."""
    alternatives = "|".join(words)
    return rf"(?<![\p{{L}}\p{{N}}_])(?i:{alternatives})(?![\p{{L}}\p{{N}}_])"


def office_key(district: Column, stop_words=OFFICE_STOP_WORDS) -> Column:
    """Matching key of an office name: stop words removed, separators squeezed
    out, lower-cased.  'north vale rto' -> 'northvale', 'st. ann, uo' -> 'stann'."""
    no_words = F.regexp_replace(district, whole_words_pattern(stop_words), "")
    return F.lower(F.regexp_replace(no_words, KEY_SEPARATORS, ""))


def entity_key(*parts: Column) -> Column:
    """Lower-cased parts joined by '_', null parts skipped."""
    return F.lower(F.concat_ws("_", *parts))


def substrings(text: Column, max_length: int) -> Column:
    """All distinct substrings of ``text`` up to ``max_length`` characters,
    the empty string included; null for null text."""
    n = F.length(text)
    per_start = F.transform(
        F.sequence(F.lit(0), n),
        lambda start: F.transform(
            F.sequence(F.lit(0), F.least(n - start, F.lit(max_length))),
            lambda size: text.substr(start + 1, size)))
    return F.array_distinct(F.flatten(per_start))


def substrings_of_lengths(text: Column, lengths) -> Column:
    """All distinct substrings of ``text`` that have one of ``lengths`` characters; none for
    null text."""
    n = F.length(text)
    fitting = F.filter(F.lit(list(lengths)).cast("array<int>"), lambda size: size <= n)
    per_size = F.transform(fitting, lambda size: F.transform(
        F.sequence(F.lit(1), n - size + 1), lambda start: text.substr(start, size)))
    return F.array_distinct(F.flatten(per_size))
