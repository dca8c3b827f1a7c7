"""Format reply trees as conversations for training.

Messages name the message they answer.  Self-joins that double their reach each time (a
message's parent, then its parent's parent, then four steps up) give every message its root,
depth and total score in as many joins as the depth has binary digits.  The branches of each
tree are ranked by score, and the chosen leaves walk back up over the same tables.

The template wraps each turn in control strings.  Inside texts they are escaped, so a text
that imitates the template stays text, and everything can be read back from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Percent codes keep a role on its header line.
ROLE_CODES = [("%", "%25"), ("\n", "%0A"), ("<", "%3C")]


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where backslashes already stand between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    for plain, code in ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _plain_role(role: Column) -> Column:
    for plain, code in reversed(ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def _climb(messages: DataFrame) -> list[DataFrame]:
    """Tables of ``id``, ``up`` (1, 2, 4 .. steps up, or null), ``total``, ``depth`` and ``root`` so far."""
    links = messages.select(F.col("message_id").alias("id"), F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"))
    known = links.select(F.col("id").alias("up"), F.lit(True).alias("known"))
    # Messages without a parent stay out of the joins: they would all meet on the null key.
    roots = links.where("up is null").withColumn("known", F.lit(None).cast("boolean"))
    answers = links.where("up is not null").join(known, "up", "left").select(*roots.columns)
    level = roots.union(answers).select(
        "id", F.when(F.col("known"), F.col("up")).alias("up"), "total", F.lit(1).cast("bigint").alias("depth"),
        F.when(F.col("known").isNull(), F.col("id")).alias("root"),
    ).checkpoint()
    levels, most = [level], level.count()
    while 2 ** len(levels) <= 2 * most and not level.where("up is not null").isEmpty():
        above = level.select(F.col("id").alias("up"), *[F.col(c).alias(f"_{c}") for c in ("up", "total", "depth", "root")])
        done = level.where("up is null")
        level = level.where("up is not null").join(above, "up").select(
            "id", F.col("_up").alias("up"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.coalesce("root", "_root").alias("root"),
        ).union(done).checkpoint()
        levels.append(level)
    return levels


def format_threads(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every reply tree, each as one conversation.

    ``messages`` has ``message_id``, ``parent_id``, ``role``, ``text`` and ``score`` (double); a path's
    score is the sum over its messages, and on a tie the smaller leaf wins.  Returns ``root_id``,
    ``leaf_id``, ``branch`` (from 1), ``score``, ``n_turns``, ``segments`` (array of ``text`` and ``loss``: the
    formatted text in pieces, with those to learn from marked) and ``formatted`` (the pieces joined).

    Null roles and texts are empty, null scores zero.  A message whose parent is missing is a
    root.  Of rows that repeat a message_id the smallest counts; rows without one are left out.
    Messages in or below a circle of replies have no root and belong to no path.
    """
    fields = ["parent_id", "role", "text", "score"]
    one = messages.where("message_id is not null").groupBy("message_id").agg(F.min(F.struct(*fields)).alias("m")).select("message_id", "m.*")
    levels = _climb(one)
    inner = levels[0].where("up is not null").select(F.col("up").alias("id"))
    leaves = levels[-1].where("up is null and root is not null").join(inner, "id", "left_anti")
    best = Window.partitionBy("root").orderBy(F.desc("total"), "id")
    chosen = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)

    steps = chosen.select(F.col("id").alias("leaf"), "root", "branch", "total", "depth", "id", F.col("depth").alias("turn"))
    for reach, level in reversed(list(enumerate(levels))):
        up = level.where("up is not null").select("id", "up")
        here = F.struct("id", "turn")
        above = F.struct(F.col("up").alias("id"), (F.col("turn") - 2**reach).alias("turn"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))
        steps = steps.join(up, "id", "left").select("leaf", "root", "branch", "total", F.explode(both).alias("at")).select(
            "leaf", "root", "branch", "total", "at.*"
        )

    turns = steps.join(one.select(F.col("message_id").alias("id"), "role", "text"), "id")
    paths = turns.groupBy("root", "leaf", "branch", "total").agg(
        F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    )
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), _role(t["role"]), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == "assistant"),
        piece(F.lit(END), F.lit(False)),
    )))
    formatted = paths.select(
        F.col("root").alias("root_id"), F.col("leaf").alias("leaf_id"), "branch", F.col("total").alias("score"),
        F.size("turns").cast("bigint").alias("n_turns"), segments.alias("segments"),
    )
    return formatted.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    body = lambda part: F.substring(part, F.lit(len(START) + 1), F.length(part))
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part: F.struct(
            _plain_role(F.substring_index(body(part), "\n", 1)).alias("role"),
            unescape(F.substring(body(part), F.instr(body(part), "\n") + 1, F.length(part))).alias("text"),
        ),
    )


def read_learned(segments: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role``, ``text`` as messages that each answer the turn before.

    Adds ``message_id`` and ``parent_id``: rows are numbered by conversation and turn (nulls first;
    then role and text), so a repeated turn follows its first.  ``score`` is the length of the text.
    """
    from tunelake.operators.ids import sequential_id

    rows = conversations.select("conv_id", "turn", "role", "text")
    numbered = sequential_id(rows, ["conv_id", "turn", "role", "text"], "message_id").checkpoint()
    before = numbered.select((F.col("message_id") + 1).alias("message_id"), F.col("conv_id").alias("_before"))
    parent = F.when(F.col("conv_id").eqNullSafe(F.col("_before")) & (F.col("message_id") > 1), F.col("message_id") - 1)
    return numbered.join(before, "message_id", "left").select(
        "conv_id", "message_id", parent.alias("parent_id"), "role", "text", F.coalesce(F.length("text"), F.lit(0)).cast("double").alias("score")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and return counts and digests read back from the result.

    ``turns_sha256`` covers role and text of each turn, each followed by a line feed;
    ``loss_sha256`` covers the text to learn from, in order.
    """
    messages = as_reply_chains(conversations)
    threads = format_threads(messages)
    names = messages.where("parent_id is null").select(F.col("message_id").alias("root_id"), "conv_id")
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = threads.join(names, "root_id").select("conv_id", "formatted", turns.alias("turns"), read_learned(F.col("segments")).alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
