"""Feature expressions: prices over whole tables, the rest on worked examples."""

from __future__ import annotations

from pyspark.sql import functions as F

from domusflow.functions import prices, text
from domusflow.plans import staging


# Price texts with what the digit reader and the simple reader make of them.
PRICES = [
    ("95 000 €", 95000.0, 95000.0), ("95000€", 95000.0, 95000.0), ("1 500 €/m²", 1500.0, None),
    # Cents become digits for one reader and a fraction for the other.
    ("95 000,50 €", 9500050.0, 95000.5), ("95.000 €", 95000.0, 95.0), ("1.250.000 €", 1250000.0, None),
    # An inner non-breaking or narrow space stops the simple reader only.
    ("95\u00a0000 €", 95000.0, None), ("95\u202f000 €", 95000.0, None),
    ("N/A", None, None), ("", None, None), ("€", None, None), ("pret la cerere", None, None), (None, None, None),
]


def test_price_readers_on_worked_examples(spark):
    frame = spark.createDataFrame([(i, e[0]) for i, e in enumerate(PRICES)], "i int, p string")
    got = frame.select("i", prices.price_digits(F.col("p")), prices.price_simple(F.col("p"))).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [e[1:] for e in PRICES]


# Descriptions with area, rooms, year, locality and layout, worked out by hand.
EXAMPLES = [
    ("Apartament 2 camere | 54 m² | Copou, Zarvena | 1985 | decomandat", 54.0, 2, 1985, "Copou", "Decomandat"),
    ("3 CAMERE | 72.5 mp | Strada Lunga, Parc, Zarvena | SEMIDECOMANDAT", 72.5, 3, None, "Strada Lunga", "Semidecomandat"),
    # "5 minute" comes before the area, and counts as one.
    ("la 5 minute de parc | 30 mp", 5.0, None, None, "Zarvena (General)", "Nespecificat"),
    # A unit price in the range of years is taken for the year.
    ("1999 €/m² | bloc 2010 | 40 m²", 40.0, None, 1999, "Zarvena (General)", "Nespecificat"),
    # Only the first year-like number counts, in range or not.
    ("1949 | 1960 | circular", None, None, None, "Zarvena (General)", "Nedecomandat"),
    ("nedecomandat | 52,5 mp | Zarvena, Copou", 5.0, None, None, "Zarvena (General)", "Decomandat"),
    ("Strada cu un nume mult prea lung 12, Zarvena", None, None, None, "Zarvena (General)", "Nespecificat"),
    ("", None, None, None, "Zarvena (General)", "Nespecificat"),
    (None, None, None, None, "Necunoscut", "Nespecificat"),
]


def test_text_features_of_worked_examples(spark):
    d = F.col("text")
    frame = spark.createDataFrame([(i, e[0]) for i, e in enumerate(EXAMPLES)], "i int, text string")
    got = frame.select(
        "i", text.extract_area(d), text.extract_rooms(d), text.extract_year(d), text.extract_locality(d), text.classify_layout(d)
    ).orderBy("i")
    assert [tuple(r)[1:] for r in got.collect()] == [e[1:] for e in EXAMPLES]


def test_strict_features_of_worked_examples(spark):
    examples = [
        ("la 5 minute | 52,5 mp | 1999 € | bloc 2010 | nedecomandat", 52.5, 2010, "Nedecomandat"),
        ("40 m² | 1949 | 1960 | semidecomandat", 40.0, 1960, "Semidecomandat"),
        ("fara date", None, None, "Nespecificat"),
        (None, None, None, "Nespecificat"),
    ]
    d = F.col("text")
    frame = spark.createDataFrame([(i, e[0]) for i, e in enumerate(examples)], "i int, text string")
    got = frame.select("i", text.strict_area(d), text.strict_year(d), text.strict_layout(d)).orderBy("i")
    assert [tuple(r)[1:] for r in got.collect()] == [e[1:] for e in examples]


def test_localized_prices(spark):
    examples = [("95 000 €", 95000.0), ("95\u00a0000 €", 95000.0), ("95.000 €", 95.0), ("1.250.000 €", 1250000.0), ("95 000,50 €", 95000.5), ("1 500 €/m²", None), ("N/A", None), (None, None)]
    frame = spark.createDataFrame([(i, e[0]) for i, e in enumerate(examples)], "i int, p string")
    got = frame.select("i", prices.price_localized(F.col("p"))).orderBy("i").collect()
    assert [r[1] for r in got] == [e[1] for e in examples]


def test_staging_of_worked_examples(spark):
    rules = spark.createDataFrame([(1, "Copou", "Premium", "copou"), (2, "Centru", "Standard/Urban", "parc")], "priority int, zone string, tier string, keyword string")
    raw = spark.createDataFrame(
        [
            (1, "t", "108 000 €", "2 camere | 54 m² | Copou, Zarvena | 1985", "u1"),
            (2, "t", "60000 €", "30 m² | Parcul Rozelor, Zarvena | 1970", "u2"),
            (3, "t", "N/A", "30 m² | Copou, Zarvena", "u3"),
            (4, "t", "50000 €", "Copou, Zarvena", None),
        ],
        "id long, title_raw string, price_raw string, description_raw string, url string",
    ).withColumn("scraped_at", F.timestamp_seconds(F.lit(0)))
    got = staging.stage_listings(raw, rules).orderBy("id").select("id", "price", "area", "rooms", "unit_price", "year_built", "age_band", "locality", "zone", "tier")
    assert [tuple(r) for r in got.collect()] == [
        (1, 108000.0, 54.0, 2, 2000.0, 1985, "Clasic (1977-2000)", "Copou", "Copou", "Premium"),
        (2, 60000.0, 30.0, None, 2000.0, 1970, "Vechi (Pre-1977)", "Parcul Rozelor", "Centru", "Standard/Urban"),
    ]
