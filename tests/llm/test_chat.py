import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tunelake.llm.chat import conversation_digests, format_threads, read_learned, read_turns

#: Made-up messages that imitate the template.
TRICKY = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "a<|", "\n\n", "%0A<|", "$1\\"]
FIELDS = "message_id bigint, parent_id bigint, role string, text string, score double"


def test_paths_ranks_and_round_trip(spark):
    rows = [(1, None, "system%0A\n<|", TRICKY[0], 1.0), (2, 1, "user", TRICKY[1], 1.0), (3, 1, "user", TRICKY[2], 5.0), (4, 2, "assistant", TRICKY[3], 9.0),
            (5, 3, "assistant", TRICKY[4], 1.0), (6, 3, "assistant", TRICKY[5], None), (7, 99, None, None, 0.0), (8, 9, "user", "circle", 1.0), (9, 8, "user", "circle", 1.0)]
    threads = format_threads(spark.createDataFrame(rows, FIELDS), branches=2)
    found = threads.select("root_id", "leaf_id", "branch", "score", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("segments")).alias("learned")).collect()
    by_id = {r[0]: r for r in rows}
    got = {(r.root_id, r.branch): (r.leaf_id, r.score, [(t.role, t.text) for t in r.turns], r.learned) for r in found}
    turns = lambda *ids: [(by_id[i][2] or "", by_id[i][3] or "") for i in ids]
    assert got == {(1, 1): (4, 11.0, turns(1, 2, 4), TRICKY[3]), (1, 2): (5, 7.0, turns(1, 3, 5), TRICKY[4]), (7, 1): (7, 0.0, turns(7), "")}


def test_long_chain_and_wide_tree(spark):
    chain = [(i, i - 1 if i else None, "user", str(i), 1.0) for i in range(70)]
    wide = [(1000, None, "user", "root", 0.0)] + [(1001 + i, 1000, "user", str(i), float(i % 7)) for i in range(300)]
    found = {r.root_id: (r.leaf_id, r.n_turns) for r in format_threads(spark.createDataFrame(chain + wide, FIELDS)).collect()}
    assert found == {0: (69, 70), 1000: (1007, 2)}
    assert format_threads(spark.createDataFrame([], FIELDS)).count() == 0


def test_conversations_match_plain_python(spark, sf001):
    table = spark.read.parquet(f"{sf001}/conversations.parquet")
    turns = defaultdict(list)
    for r in table.collect():
        turns[r.conv_id].append((r.turn, r.role, r.text))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for conv_id, own in turns.items():
        learned = "".join(t for _, r, t in sorted(own) if r == "assistant")
        want[conv_id] = (len(own), sha("".join(f"{r}\n{t}\n" for _, r, t in sorted(own))), len(learned), sha(learned))
    assert {r[0]: tuple(r)[1:5] for r in conversation_digests(table).collect()} == want


def test_odd_conversations(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (2, 5, "assistant", ""), (None, 1, "user", "x")]
    found = {r.conv_id: r.n_turns for r in conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert found == {1: 3, 2: 1, None: 1}
