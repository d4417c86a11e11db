"""Column functions that read listing features out of card text.

All are JVM expressions (regular expressions, `when` chains and array
higher-order functions), so they run inside Spark's generated code with no
Python worker. Default mode reproduces the published extraction rules,
including their known slips; `strict_*` variants fix them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from domusflow.config import (
    DEFAULT_RULES,
    LAYOUT_DETACHED,
    LAYOUT_NOT_DETACHED,
    LAYOUT_SEMI,
    LAYOUT_UNKNOWN,
    WHITESPACE_CLASS as WS,
    ListingRules,
)

_STRIP = rf"^{WS}+|{WS}+$"


def strip_unicode(text: Column) -> Column:
    """Trim leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, _STRIP, "")


def strip_leading(text: Column, chars: str) -> Column:
    """Remove any leading run of the characters in `chars` (a set, not a prefix)."""
    return F.ltrim(text, F.lit(chars)) if chars else text


def _first_group(text: Column, pattern: str, group: int = 1) -> Column:
    """The group of the leftmost match; null when nothing matches. Every
    pattern here captures at least one character, so an empty extract means
    no match and one regex pass suffices."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def extract_area(text: Column) -> Column:
    """Leftmost number followed by optional white space and `m`.

    The bare `m` also matches `5 minute` and the `5` of `52,5 mp`; see
    `strict_area` for the fixed reading.
    """
    return _first_group(F.lower(text), rf"([0-9]+(?:\.[0-9]+)?){WS}*m").try_cast("double")


def extract_rooms(text: Column) -> Column:
    """Leftmost digit run followed by optional white space and `camer`."""
    return _first_group(F.lower(text), rf"([0-9]+){WS}*camer").try_cast("int")


def extract_year(text: Column, rules: ListingRules = DEFAULT_RULES) -> Column:
    """Leftmost four digits starting 19 or 20 (no word boundary), kept only
    inside the plausible range; a unit price such as 1985 €/m² written before
    the real year is read as the year.
    """
    year = _first_group(text, r"((?:19|20)[0-9]{2})").try_cast("int")
    return F.when(year.between(rules.year_min, rules.year_max), year)


def unit_price_digits(text: Column) -> Column:
    """Digits of the first digit run followed by optional white space and `€/m²`."""
    return _first_group(text, rf"([0-9]+){WS}*€/m²")


def year_from_unit_price(text: Column) -> Column:
    """True when the leftmost 19xx/20xx match lies inside the card's unit price.

    Both positions are 1-based character offsets: the year match starts at
    `y` and the unit-price digit run spans `[u, u + len)`.
    """
    year_pos = F.regexp_instr(text, F.lit(r"(?:19|20)[0-9]{2}"))
    unit_run = unit_price_digits(text)
    unit_pos = F.regexp_instr(text, F.lit(rf"[0-9]+{WS}*€/m²"))
    inside = (year_pos >= unit_pos) & (year_pos + 4 <= unit_pos + F.length(unit_run))
    return F.coalesce((year_pos > 0) & (unit_pos > 0) & inside, F.lit(False))


def extract_locality(text: Column, rules: ListingRules = DEFAULT_RULES) -> Column:
    """Locality from the first address-like segment of a pipe-joined card.

    A segment qualifies when it holds a comma and the city word (case
    ignored, diacritics not folded). Its candidate is the stripped text before
    the first comma, accepted when shorter than the limit and not the city
    itself. No qualifying segment gives the general locality; a missing text
    gives the unknown locality.
    """
    city = rules.city.lower()
    segments = F.split(text, r"\|", -1)
    candidates = F.transform(
        F.filter(segments, lambda s: s.contains(",") & F.lower(s).contains(city)),
        lambda s: strip_unicode(F.substring_index(s, ",", 1)),
    )
    accepted = F.filter(
        candidates,
        lambda c: (F.length(c) < rules.max_locality_length) & (F.lower(c) != F.lit(city)),
    )
    return F.when(text.isNull(), F.lit(rules.unknown_locality)).otherwise(
        F.coalesce(F.get(accepted, 0), F.lit(rules.general_locality))
    )


def classify_layout(text: Column) -> Column:
    """Floor-plan layout by ordered substring rules.

    `semidecomandat` is tested first and `decomandat` second, so the text
    `nedecomandat` lands in `Decomandat`; `strict_layout` tests it first.
    """
    low = F.lower(text)
    return (
        F.when(low.contains("semidecomandat"), F.lit(LAYOUT_SEMI))
        .when(low.contains("decomandat"), F.lit(LAYOUT_DETACHED))
        .when(low.contains("nedecomandat") | low.contains("circular"), F.lit(LAYOUT_NOT_DETACHED))
        .otherwise(F.lit(LAYOUT_UNKNOWN))
    )


def age_band(year: Column, rules: ListingRules = DEFAULT_RULES) -> Column:
    """Three construction-age bands; a missing year stays missing."""
    return (
        F.when(year < rules.old_before, F.lit(rules.band_old))
        .when(year <= rules.classic_until, F.lit(rules.band_classic))
        .when(year.isNotNull(), F.lit(rules.band_new))
    )


def unit_price(price: Column, area: Column) -> Column:
    """Price per m², rounded half-to-even at 2 decimals; null unless both are
    non-null and non-zero."""
    ratio = F.try_divide(F.nullif(price, F.lit(0.0)), F.nullif(area, F.lit(0.0)))
    return F.rint(ratio * 100) / 100


# ---------------------------------------------------------------- strict mode


def strict_area(text: Column) -> Column:
    """First number (decimal point or comma) not preceded by a digit and
    followed by optional white space and `m²` or `mp`."""
    raw = _first_group(F.lower(text), rf"(?<![0-9])([0-9]+(?:[.,][0-9]+)?){WS}*m(?:²|p)")
    return F.regexp_replace(raw, ",", ".").try_cast("double")


def strict_year(text: Column, rules: ListingRules = DEFAULT_RULES) -> Column:
    """First standalone four-digit 19xx/20xx run that is not a price (not
    followed by `€`) and lies in the plausible range; later runs are tried
    when earlier ones fail."""
    runs = F.regexp_extract_all(
        F.lower(text), F.lit(rf"(?<![0-9])((?:19|20)[0-9]{{2}})(?![0-9])(?!{WS}*€)"), 1
    )
    years = F.transform(runs, lambda r: r.try_cast("int"))
    ok = F.filter(years, lambda y: y.between(rules.year_min, rules.year_max))
    return F.get(ok, 0)


def strict_layout(text: Column) -> Column:
    """Layout with `nedecomandat` and `circular` tested before the others."""
    low = F.lower(text)
    return (
        F.when(low.contains("nedecomandat") | low.contains("circular"), F.lit(LAYOUT_NOT_DETACHED))
        .when(low.contains("semidecomandat"), F.lit(LAYOUT_SEMI))
        .when(low.contains("decomandat"), F.lit(LAYOUT_DETACHED))
        .otherwise(F.lit(LAYOUT_UNKNOWN))
    )
