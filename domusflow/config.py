"""Rules that turn listing text into features.

Every literal that decides a result lives here, so a deployment for another
city or site changes one object instead of the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Python's `\s` in text patterns: ASCII white space, the information
# separators U+001C-U+001F, U+0085 and every Unicode space separator.
WHITESPACE_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


@dataclass(frozen=True)
class PlausibilityRule:
    """A named row predicate; a row breaking it is implausible."""

    name: str
    sql: str


# The five plausibility rules of the cleaning job, in the order they run.
DEFAULT_PLAUSIBILITY_RULES = (
    PlausibilityRule("small_expensive", "area < 40 AND price > 75000"),
    PlausibilityRule("large_cheap", "area > 80 AND price < 130000"),
    PlausibilityRule("tiny", "area < 20"),
    PlausibilityRule("large_few_rooms", "area > 70 AND rooms <= 2"),
    PlausibilityRule("four_rooms", "rooms = 4"),
)


@dataclass(frozen=True)
class ListingRules:
    """Parameters of feature extraction and cleaning.

    city: lower-case city word that marks the address segment of a card.
    general_locality: locality given when no address segment qualifies.
    unknown_locality: locality given to a missing description.
    unmapped_zone / default_tier: zone and tier of a locality no keyword hits.
    """

    city: str = "zarvena"
    general_locality: str = "Zarvena (General)"
    unknown_locality: str = "Necunoscut"
    max_locality_length: int = 30
    unmapped_zone: str = "gunoi"
    default_tier: str = "Periferie"
    year_min: int = 1950
    year_max: int = 2026
    # Age bands: before old_before is old, up to classic_until is classic.
    old_before: int = 1977
    classic_until: int = 2000
    band_old: str = "Vechi (Pre-1977)"
    band_classic: str = "Clasic (1977-2000)"
    band_new: str = "Nou (Post-2000)"
    site_origin: str = "https://imobil.example"
    promoted_url_fragment: str = "/hpr/"
    missing_price_text: str = "N/A"
    unknown_title: str = "Titlu Necunoscut"
    iqr_k: float = 1.5
    plausibility_rules: tuple = field(default=DEFAULT_PLAUSIBILITY_RULES)


DEFAULT_RULES = ListingRules()

# The levels of the categories that regressions use, in code-point order.
TIER_LEVELS = ("Accesibil/Rezidential", "Periferie", "Premium", "Standard/Urban")
AGE_LEVELS = (DEFAULT_RULES.band_classic, DEFAULT_RULES.band_new, DEFAULT_RULES.band_old)

# Layout labels, as they appear in the analysis table.
LAYOUT_SEMI = "Semidecomandat"
LAYOUT_DETACHED = "Decomandat"
LAYOUT_NOT_DETACHED = "Nedecomandat"
LAYOUT_UNKNOWN = "Nespecificat"
