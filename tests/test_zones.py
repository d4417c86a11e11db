"""Keyword search and zone mapping against plain containment."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from domusflow.operators.keywords import KeywordAutomaton
from domusflow.operators.zones import ZoneRules, map_zones, zone_tier

SCHEMA = "priority int, zone string, tier string, keyword string"


def expected(text, rules):
    hits = [(p, z, t) for p, z, t, k in rules if text is not None and k.lower() in text.lower()]
    return min(hits)[1:] if hits else ("gunoi", "Periferie")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abc", max_size=5), max_size=8), st.text("abcd", max_size=20))
def test_states_know_every_keyword_that_ends_in_them(keywords, text):
    automaton = KeywordAutomaton.build([(k, rank) for rank, k in enumerate(keywords)])
    state, best = 0, automaton.best[0]
    for c in text:
        symbol = automaton.symbols[ord(c)] if ord(c) < len(automaton.symbols) else 0
        state = automaton.next_state[state, symbol]
        best = min(best, automaton.best[state])
    assert best == min((rank for rank, k in enumerate(keywords) if k in text), default=len(keywords))


@pytest.mark.parametrize("count", [0, 39, 5000])
def test_zones_of_any_number_of_keywords_in_batch_and_stream(spark, count, tmp_path):
    # Rules and localities made up for the test.
    pick = random.Random(count)
    word = lambda: "".join(pick.choices("aăbcdeșit ", k=pick.randint(3, 7)))
    rules = [(k // 4, f"zone {k // 4}", f"tier {k // 40}", word().title()) for k in range(count)]
    places = [None, "", "ȘTEFAN 🙂", *[word() + word().upper() + word() for _ in range(300)]]
    frame = spark.createDataFrame([(p,) for p in places], "locality string")
    table = spark.createDataFrame(rules, SCHEMA)
    want = sorted(((p, *expected(p, rules)) for p in places), key=str)
    assert sorted(map(tuple, map_zones(frame, "locality", table).collect()), key=str) == want

    frame.write.parquet(f"{tmp_path}/in")
    stream = map_zones(spark.readStream.schema(frame.schema).parquet(f"{tmp_path}/in"), "locality", table)
    stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect()), key=str) == want


def test_tier_of_a_zone_name(spark):
    rules = ZoneRules.from_table(spark.createDataFrame([(2, "Copou", "Premium", "copou"), (1, "Parc", None, "parc")], SCHEMA))
    frame = spark.createDataFrame([("Copou",), ("Parc",), ("other",), (None,)], "zone string")
    assert [r[0] for r in frame.select(zone_tier(F.col("zone"), rules)).collect()] == ["Premium", "Periferie", "Periferie", "Periferie"]
