"""Keyword mapping of free-text localities to zones and tiers.

The rules are a table `(priority, zone, tier, keyword)`: a locality maps to
the zone of smallest priority (then smallest zone name) having a keyword that
its lower-cased text contains. Keywords match inside words on purpose.

All keywords are looked for in one pass over the text (`operators.keywords`),
so there is one plan for any number of rules: no join and no shuffle, in batch
jobs and on streams.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domusflow.config import DEFAULT_RULES, ListingRules
from domusflow.operators.keywords import KeywordAutomaton


@dataclass(frozen=True)
class ZoneRules:
    """Zones in match order, each with its tier and keywords."""

    zones: tuple  # ((zone, tier, (keyword, ...)), ...)

    @classmethod
    def from_table(cls, rules: DataFrame) -> ZoneRules:
        """Read the keyword dictionary, which the driver and each task hold."""
        rows = rules.select("priority", "zone", "tier", F.lower("keyword").alias("keyword")).distinct().orderBy("priority", "zone", "tier", "keyword").collect()
        ordered: dict = {}
        for r in rows:
            entry = ordered.setdefault((r["priority"], r["zone"]), [r["tier"], []])
            entry[1].append(r["keyword"])
        return cls(tuple((z, t, tuple(k)) for (_, z), (t, k) in ordered.items()))

    @cached_property
    def automaton(self) -> KeywordAutomaton:
        return KeywordAutomaton.build([(k, place) for place, (_, _, keywords) in enumerate(self.zones) for k in keywords])

    def place(self, locality: Column) -> Column:
        """The place of the locality's zone among `zones`; null if none fits."""
        return self.automaton.best_rank(F.lower(locality))

    def _named(self, field: int) -> Column:
        return F.array(*[F.lit(zone[field]) for zone in self.zones]) if self.zones else F.array().cast("array<string>")


def map_zones(
    df: DataFrame,
    locality_col: str,
    rules: DataFrame,
    settings: ListingRules = DEFAULT_RULES,
    zone_col: str = "zone",
    tier_col: str = "tier",
) -> DataFrame:
    """Add zone and tier columns for the locality column of `df`; a null
    locality and one without a keyword are unmapped."""
    compiled = ZoneRules.from_table(rules)
    # A one-element generator, so that both columns share one search.
    found = F.inline(F.array(F.struct(F.coalesce(compiled.place(F.col(locality_col)), F.lit(-1)).alias("_place"))))
    searched = df.select(*df.columns, found)
    place = F.when(F.col("_place") >= 0, F.col("_place"))
    return searched.withColumns({
        zone_col: F.coalesce(F.get(compiled._named(0), place), F.lit(settings.unmapped_zone)),
        tier_col: F.coalesce(F.get(compiled._named(1), place), F.lit(settings.default_tier)),
    }).drop("_place")


def zone_tier(zone: Column, rules: ZoneRules, default: str = DEFAULT_RULES.default_tier) -> Column:
    """Tier of a zone name; a zone the rules don't list gets the default tier."""
    place = F.array_position(rules._named(0), zone) - 1
    return F.coalesce(F.get(rules._named(1), F.when(place >= 0, place).cast("int")), F.lit(default))
