"""Decontamination, licence notices, the quality model and tokens, against what the texts are known to hold."""

import hashlib
import random
import textwrap

import tiktoken
from pyspark.sql import functions as F

from tunelake.llm.byte_bpe import SPLIT, detokenize, round_trips, tokenize, transducer
from tunelake.llm.decontamination import contaminated
from tunelake.llm.jobs import quality_scores, vocabulary
from tunelake.llm.licences import NOTICES, UNKNOWN, licence_notices, ordinary_lines, train_notices


def test_leaks_copied_and_edited(spark, documents, sf001, prose, odd_docs, no_docs):
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    found = {(r.doc_id, r.item_id) for r in contaminated(documents, benchmark).collect()}
    items = benchmark.collect()
    assert {(d.doc_id, i.item_id) for d in documents.collect() for i in items if i.text in d.text} == found

    item = prose(5, 50)
    words = item.split()
    edited = [" ".join(words[:30] + ["changed"] + words[31:]), " ".join(words[:25]), item.upper(), " ".join(words[3:])]
    docs = spark.createDataFrame([(i, f"{prose(20 + i, 30)} {t} {prose(40 + i, 30)}") for i, t in enumerate(edited)], "doc_id bigint, text string")
    tested = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "one two three")], "item_id bigint, text string")
    assert {r.doc_id for r in contaminated(docs, tested).collect()} == {0, 2, 3}
    assert contaminated(odd_docs, tested).count() == 0 == contaminated(no_docs, tested).count()
    assert contaminated(docs, tested.where("item_id > 9")).count() == 0


def test_every_edited_item_near_the_limit_is_found(spark):
    """One changed word in 49 to 64 leaves a similarity of 0.80 to 0.85."""
    draw = random.Random(4)
    items = [[f"w{draw.randrange(50_000)}" for _ in range(49 + i % 16)] for i in range(3000)]
    edited = [" ".join(["before", *words[:20], "changed", *words[21:], "after"]) for words in items]
    docs = spark.createDataFrame(list(enumerate(edited)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id bigint, text string")
    found = contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(len(items))}
    assert all(0.8 <= r.similarity < 0.86 for r in found)


def test_licence_notices(documents, odd_docs, no_docs):
    model = train_notices(documents)
    rows = licence_notices(documents, model).collect()
    found = {(r.doc_id, r.paragraph) for r in rows}
    lines = [(d.doc_id, n, line) for d in documents.collect() for n, line in enumerate(d.text.split("\n"))]
    assert found == {(i, n) for i, n, line in lines if "icensed under" in line or "MIT License" in line or "rights reserved" in line}
    reserved = {(i, n) for i, n, line in lines if "rights reserved" in line}
    assert reserved and reserved == {(r.doc_id, r.paragraph) for r in rows if r.licence == "unknown"}
    assert licence_notices(odd_docs, model).count() == 0 == licence_notices(no_docs, train_notices(no_docs)).count()


def test_notices_of_unlisted_families_are_unknown(spark, documents):
    """Also where a notice shares no two words in a row with a known one, and where the training has seen it."""
    notices = ["Distributed under the Artistic License 2.0", "Reserved: license, copyright, rights", "Released under the Zlib License."]
    docs = spark.createDataFrame([(i, f"{n}\n\n \n{n}") for i, n in enumerate(notices)], "doc_id bigint, text string")
    plain = documents.select("doc_id", "text")
    for model in (train_notices(plain), train_notices(plain.union(docs))):
        found = {(r.doc_id, r.paragraph, r.licence) for r in licence_notices(docs, model).collect()}
        assert found == {(i, n, "unknown") for i in range(len(notices)) for n in (0, 3)}


def test_wrapped_notices_keep_their_family(spark, documents, prose):
    """Every notice of every family, wrapped as in a source file's head, between other paragraphs."""
    notices = [(family, n) for family, own in NOTICES.items() if family != UNKNOWN for n in own]
    texts, families = [], []
    for width in (60, 76, 120):
        for mark in ("", "# ", " * "):
            for family, notice in notices:
                families.append(family)
                texts.append("\n".join([prose(len(texts), 9), "", *(mark + line for line in textwrap.wrap(notice, width)), "", prose(7, 9)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = [(r.doc_id, r.licence) for r in licence_notices(docs, train_notices(documents)).collect()]
    assert sorted(found) == list(enumerate(families))


def test_ordinary_lines_are_those_with_the_smallest_hashes(spark, prose):
    """From all parts of long lines, each different line once."""
    long = "x" * 2000 + "y" * 2000 + "z"
    texts = [prose(i, 5) + "\n \n" + prose(i + 1, 5) for i in range(900)] + [long, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    lines = {line for t in texts[:900] for line in t.split("\n") if line.strip()} | {"x" * 2000, "y" * 2000, "z"}
    assert set(ordinary_lines(docs, 5000)) == lines
    hashed = spark.createDataFrame([(x,) for x in lines], "line string").orderBy(F.xxhash64("line")).limit(50).collect()
    assert set(ordinary_lines(docs, 50)) == {r.line for r in hashed}


def test_unknown_and_common_words_are_no_notices(spark, documents):
    draw = random.Random(6)
    texts = [" ".join(f"x{draw.randrange(10**9)}" for _ in range(1 + i % 400)) for i in range(2000)] + ["The.", "with", "Free"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert licence_notices(docs, train_notices(documents)).count() == 0


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = quality_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.97


def test_tokens_equal_the_reference_encoding(spark, documents, odd_docs, no_docs):
    machine = transducer(vocabulary())
    known = tiktoken.Encoding("known", pat_str=SPLIT.pattern, mergeable_ranks=machine.ranks, special_tokens={})
    draw = random.Random(3)
    for _ in range(1500):
        letters = "".join(draw.choice("abcdeinrst   '!?aaéüß日🎉 \r\n\t\x1c01") for _ in range(draw.randint(0, 40)))
        tokens = b"".join(draw.choice(list(machine.ranks)[:9000]) for _ in range(draw.randint(0, 6))).decode("utf-8", "replace")
        assert machine.encode(letters) == known.encode_ordinary(letters)
        assert machine.encode(tokens) == known.encode_ordinary(tokens)
    for long in ("x" * 20_000, "".join(draw.choice("abeinrst") for _ in range(30_000)), " " * 9000 + "a  b\n  c " + "\n" * 5000):
        assert machine.encode(long) == known.encode_ordinary(long)
    texts = {r.doc_id: r.text for r in documents.limit(200).collect()}
    tokens = tokenize(documents.where(F.col("doc_id").isin(*texts)), vocabulary())
    assert {r._id: r.ids for r in tokens.collect()} == {i: known.encode_ordinary(t) for i, t in texts.items()}
    assert {r._id: r.text for r in detokenize(tokens, vocabulary()).collect()} == texts
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = [(len(ids), sha(",".join(map(str, ids))), sha(text)) for text in (r.text or "" for r in odd_docs.collect()) for ids in [known.encode_ordinary(text)]]
    found = round_trips(odd_docs, vocabulary()).select("n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert sorted(map(tuple, found)) == sorted(wanted) and round_trips(no_docs, vocabulary()).count() == 0
