"""Label canonicalisation: map messy text onto official spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_key(c: Column) -> Column:
    """Lower-cased text with all leading and trailing white space removed.

    ``trim`` strips only spaces, so tabs, newlines and Unicode spaces (such as the
    no-break space) around a label are removed with a Unicode-aware expression.
    """
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def map_labels(c: Column, mapping: dict[str, str]) -> Column:
    """Look the canonical key of ``c`` up in a literal ``{key: label}`` map (NULL when absent)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), label_key(c))


def canonical_map(official: list[str]) -> dict[str, str]:
    """Map from the lower-case form of each official label to the label itself."""
    return {o.lower(): o for o in official}


def standardize(c: Column, official: list[str], what: str) -> Column:
    """Official spelling of ``c`` ignoring case and surrounding white space.

    A non-null value that matches no official label fails the job with an error
    naming the column and the value. Most values are spelled officially already and
    are taken as they are, without a search for white space.
    """
    mapped = map_labels(c, canonical_map(official))
    return F.when(c.isin(official), c).when(
        c.isNotNull() & mapped.isNull(),
        F.raise_error(F.concat(F.lit(f"unknown {what}: "), c)),
    ).otherwise(mapped)


def dollars(amount: Column) -> Column:
    """Whole dollars for display: -1234.5 becomes -$1,235."""
    whole = F.round(F.abs(amount.cast("decimal(38,2)")), 0)
    return F.concat(F.when((amount < 0) & (whole > 0), "-").otherwise(""), F.lit("$"), F.format_number(whole, 0))


def percent(share: Column) -> Column:
    """A share of 1 as a percentage for display: 0.1234 becomes 12.3%."""
    return F.concat(F.format_number(F.round(100 * share.cast("decimal(38,6)"), 1), 1), F.lit("%"))


def hour_label(hour: Column) -> Column:
    """Hour of the day on a twelve-hour clock: 0 becomes 12am, 13 becomes 1pm."""
    return F.concat(F.when(hour % 12 == 0, 12).otherwise(hour % 12).cast("string"), F.when(hour < 12, "am").otherwise("pm"))
