"""Expected rows written out by hand for rules that are easy to loosen by accident."""

from datetime import datetime

import pytest
from pyspark.sql.types import IntegerType

from tunelake.functions import to_number
from tunelake.operators import match_like


def test_numbers_are_decimal_text(spark):
    texts = ["7", "-7.0", "1e3", "7f", "9d", "0x1", "NaN", "", " 5 ", "1.2.3"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = frame.select("i", to_number("t", IntegerType()).alias("n")).orderBy("i").collect()
    assert [r.n for r in rows] == [7, -7, 1000, None, None, None, None, None, 5, None]


def test_many_double_patterns(spark):
    """Titles and artists that both hold wildcards, with literals at any place or none."""
    patterns = [(f"S{i}", f"%{i:03d}_", f"A{i % 10}%") for i in range(300)] + [("any", "%", "%"), ("short", "_", "%_"), ("in", "%é 0%", "%1%")]
    catalog = spark.createDataFrame([(s, s, t, a) for s, t, a in patterns], "song_id string, artist_id string, title string, artist_name string")
    plays = [(f"é {i:03d}x", f"A{i % 10}") for i in range(0, 300, 7)] * 2 + [("q", "z"), (None, "z")]
    found = match_like(spark.createDataFrame(plays, "song string, artist string"), catalog).collect()
    want = []
    for song, artist in plays:
        if song is not None:
            want += [(song, artist, "any")]
            if len(song) == 1:
                want += [(song, artist, "short")]
            else:
                want += [(song, artist, f"S{int(song[2:5])}")]
                want += [(song, artist, "in")] if song[2] == "0" and artist == "A1" else []
    assert sorted((r.song, r.artist, r.song_id) for r in found) == sorted(want)
