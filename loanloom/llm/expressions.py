"""Column expressions for the matches of a regular expression, made of built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def to_valid_utf8(text: Column | str) -> Column:
    """The value as a string in which bytes that are not UTF-8, as crawled text can hold, become U+FFFD."""
    return F.make_valid_utf8(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def word_count(text: Column | str) -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def _prefix_sums(values: Column) -> Column:
    """The prefix sums of a non-empty array. Doubling the reach takes n log n steps, where appending takes n squared."""

    def double_reach(sums: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - reach), F.lit(0))
        )

    return let(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v)).cast("int")), v, double_reach
        ),
    )


def find_all(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot match empty text."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def locate_all(text: Column, pattern: str) -> Column:
    """The matches as structs of `value`, `start` and `end`: code points from 0, with the end exclusive."""

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        ends = _prefix_sums(
            F.zip_with(gaps, found, lambda gap, value: F.length(gap) + F.length(value))
        )
        spans = F.zip_with(
            found,
            ends,
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(found) > 0, spans).otherwise(F.array())

    return let(find_all(text, pattern), located)


def replace_all(text: Column, pattern: str, replacements: Column) -> Column:
    """The text with the n-th match of the pattern replaced by the n-th of `replacements`."""
    pieces = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, value: F.concat_ws("", gap, value),
    )
    return F.when(F.size(replacements) > 0, F.array_join(pieces, "")).otherwise(text)
