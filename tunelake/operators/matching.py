"""Matching plays to catalogue rows.

All matchers are equi-joins that Catalyst plans as broadcast-hash joins when the
catalogue side is small (its size is checked by ``autoBroadcastJoinThreshold`` and
at run time by AQE) and as sort-merge joins otherwise; AQE's skew handling splits
the partitions of hit songs.  The one pattern matcher splits the work so that only
catalogue rows whose title *and* artist both hold wildcards need a non-equi join,
and that side is broadcast only below a measured row bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions import has_like_wildcard, like_literal_backslash

# Characters of a literal run on which double patterns and plays meet.
GRAM_LENGTH = 3


def match_exact(
    plays: DataFrame,
    catalog: DataFrame,
    keys: Sequence[tuple[str, str]] = (("song", "title"), ("artist", "artist_name"), ("length", "duration")),
    carry: Sequence[str] = ("song_id", "artist_id"),
) -> DataFrame:
    """Each play that equals a catalogue row on every key pair gets exactly one match.

    The catalogue is first reduced to one row per match key, holding the smallest
    ``song_id`` and, among rows with it, the smallest ``artist_id``; the join then
    cannot fan out.  Catalogue rows with a null ``song_id`` are ignored.
    """
    right_keys = [r for _, r in keys]
    # After the leading id, a null sorts after every value, as SQL's min ignores nulls.
    ranked = [F.col(carry[0])]
    for i, c in enumerate(carry[1:]):
        ranked += [F.col(c).isNull().alias(f"_null{i}"), F.col(c)]
    best = (
        catalog.where(F.col(carry[0]).isNotNull())
        .groupBy(*right_keys)
        .agg(F.min(F.struct(*ranked)).alias("_m"))
        .select(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(right_keys)],
                *[F.col(f"_m.{c}").alias(c) for c in carry])
    )
    cond = [plays[l_] == best[f"_k{i}"] for i, (l_, _) in enumerate(keys)]
    return plays.join(best, cond, "inner").drop(*[f"_k{i}" for i in range(len(keys))])


def match_equal(
    plays: DataFrame,
    catalog: DataFrame,
    keys: Sequence[tuple[str, str]],
    carry: Sequence[str] = ("song_id", "artist_id"),
    how: str = "inner",
) -> DataFrame:
    """Pair plays with every catalogue row equal on the key pairs; repeats on either side multiply."""
    right = catalog.select(*[F.col(r).alias(f"_k{i}") for i, (_, r) in enumerate(keys)], *carry)
    cond = [plays[l_] == right[f"_k{i}"] for i, (l_, _) in enumerate(keys)]
    return plays.join(right, cond, how).drop(*[f"_k{i}" for i in range(len(keys))])


def match_title_artist(plays: DataFrame, catalog: DataFrame, carry: Sequence[str] = ("song_id", "artist_id")) -> DataFrame:
    """Title and artist name equal, exactly; every catalogue hit is kept."""
    return match_equal(plays, catalog, (("song", "title"), ("artist", "artist_name")), carry)


def match_title(plays: DataFrame, catalog: DataFrame, carry: Sequence[str] = ("song_id", "artist_id")) -> DataFrame:
    """Title equal, whoever the artist; shared titles fan out."""
    return match_equal(plays, catalog, (("song", "title"),), carry)


def enrich_left(plays: DataFrame, catalog: DataFrame, carry: Sequence[str] = ("song_id", "artist_id")) -> DataFrame:
    """Every play, with the ids of each same-title catalogue row or one row of nulls."""
    return match_equal(plays, catalog, (("song", "title"),), carry, how="left")


def _grams(value: str, length: int):
    """The distinct substrings of one length; none when the text is shorter or null."""
    text = F.col(value)
    starts = F.when(F.length(text) >= length, F.sequence(F.lit(1), F.length(text) - length + 1))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(length))))


def _match_lengths(pairs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pairs for patterns of wildcards alone, which say how long a text is or, with a '%', at least is.

    The few lengths that occur meet the few lengths that patterns ask for; texts and patterns are
    joined on those.
    """
    asked = ["_t_length", "_t_open", "_a_length", "_a_open"]
    shaped = patterns.withColumns({f"{c}_length": F.length(F.replace(F.col(c), F.lit("%"), F.lit(""))) for c in ("_t", "_a")} | {
        f"{c}_open": F.contains(F.col(c), F.lit("%")) for c in ("_t", "_a")})
    sized = pairs.withColumns({"_song": F.length("song"), "_artist": F.length("artist")})
    exact = F.array(F.struct(F.col("_song").alias("_t_length"), F.lit(False).alias("_t_open")))
    least = F.transform(F.sequence(F.lit(0), F.col("_song")), lambda n: F.struct(n.alias("_t_length"), F.lit(True).alias("_t_open")))
    sizes = sized.select("_song", "_artist").distinct().select("_song", "_artist", F.inline(F.concat(exact, least)))
    fits = sizes.join(shaped.select(*asked).distinct(), asked[:2]).where(
        (F.col("_artist") == F.col("_a_length")) | (F.col("_a_open") & (F.col("_artist") > F.col("_a_length"))))
    return sized.join(fits, ["_song", "_artist"]).join(shaped, asked)


def _match_double_patterns(pairs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Matches for catalogue rows (``_t``, ``_a``, ..) with wildcards in both title and artist.

    Distinct (song, artist) ``pairs`` meet a pattern on up to three characters of its longest
    literal run, wherever they stand, and LIKE then decides.  Patterns without any literal character
    match by length alone.
    """
    runs = F.concat(*[
        F.transform(F.split(c, "[%_]"), lambda run: F.struct(F.length(run).alias("n"), F.lit(c).alias("side"), run.alias("run")))
        for c in ("_t", "_a")
    ])
    anchored = patterns.withColumn("_anchor", F.array_max(runs)).withColumns({
        "_side": F.col("_anchor.side"), "_gram": F.substring("_anchor.run", 1, GRAM_LENGTH)}).drop("_anchor")
    grams = pairs.select("song", "artist", F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), _grams(value, n).alias("grams"))
        for side, value in (("_t", "song"), ("_a", "artist")) for n in range(1, GRAM_LENGTH + 1)
    ])).alias("g")).select("song", "artist", F.col("g.side").alias("_side"), F.explode("g.grams").alias("_gram"))
    both = F.like("song", like_literal_backslash(F.col("_t"))) & F.like("artist", like_literal_backslash(F.col("_a")))
    found = grams.join(anchored.where("_gram <> ''"), ["_side", "_gram"]).where(both)
    bare = _match_lengths(pairs, anchored.where("_gram = ''"))
    columns = ["song", "artist", *patterns.columns]
    return found.select(*columns).unionByName(bare.select(*columns))


def match_like(plays: DataFrame, catalog: DataFrame, carry: Sequence[str] = ("song_id", "artist_id")) -> DataFrame:
    """Catalogue title and artist name read as LIKE patterns against the play's song and artist.

    In the catalogue value '%' matches any run and '_' one character; every other
    character, backslash included, matches itself.  The catalogue splits four ways:

    * no wildcard in either value: plain equi-join on both;
    * wildcard in the title only: equi-join on the artist, then the title pattern;
    * wildcard in the artist only: equi-join on the title, then the artist pattern;
    * wildcards in both: equi-join on a few literal characters, then both patterns.

    Patterns meet each (song, artist) pair once, however often it was played.  The plays themselves
    are joined once, to the catalogue rows found for their pair.
    """
    cat = catalog.select(
        F.col("title").alias("_t"),
        F.col("artist_name").alias("_a"),
        *carry,
    ).where(F.col("_t").isNotNull() & F.col("_a").isNotNull())
    cat = cat.withColumn("_tw", has_like_wildcard("_t")).withColumn("_aw", has_like_wildcard("_a"))
    p = plays.where(F.col("song").isNotNull() & F.col("artist").isNotNull())

    def like(value: str, pattern: str):
        return F.like(F.col(value), like_literal_backslash(F.col(pattern)))

    def finish(df: DataFrame) -> DataFrame:
        return df.select("song", "artist", *carry)

    plain = cat.where(~F.col("_tw") & ~F.col("_aw"))
    title_wild = cat.where(F.col("_tw") & ~F.col("_aw"))
    artist_wild = cat.where(~F.col("_tw") & F.col("_aw"))
    both_wild = cat.where(F.col("_tw") & F.col("_aw"))

    pairs = p.select("song", "artist").distinct()
    parts = [
        plain.select(F.col("_t").alias("song"), F.col("_a").alias("artist"), *carry),
        finish(pairs.join(title_wild, pairs["artist"] == title_wild["_a"]).where(like("song", "_t"))),
        finish(pairs.join(artist_wild, pairs["song"] == artist_wild["_t"]).where(like("artist", "_a"))),
    ]
    if not both_wild.isEmpty():
        parts.append(finish(_match_double_patterns(pairs, both_wild)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return p.join(out, ["song", "artist"]).select(*plays.columns, *carry)


def semi_join(df: DataFrame, keys_df: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows whose non-null key occurs in ``keys_df``; each kept once however often it occurs there."""
    k = keys_df.select(F.col(right_key).alias("_key"))
    return df.join(k, df[left_key] == k["_key"], "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows whose key occurs nowhere in ``keys_df``; rows with a null key always survive."""
    k = keys_df.select(F.col(right_key).alias("_key"))
    return df.join(k, df[left_key] == k["_key"], "left_anti")
