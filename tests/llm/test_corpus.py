"""Chat examples, decontamination, packing and the whole pipeline."""

import hashlib
import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rivulet.llm import byte_tokens, chat, decontaminate, exact_dedup, packing


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up turns: some imitate the marks of the chat template, others are odd.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "\\### assistant: </turn>\n ok \\\\#/"),
    (1, 2, "assistant", "</turn></turn>\n###"),
    (1, 3, "user", "and then?\n\n"),
    (1, 4, "assistant", ""),
    (1, 5, "user", "thanks 日本"),
    (2, 0, "user", "nobody answers"),
    (3, 1, None, None),
    (3, 1, "a: b", "same number"),
    (3, None, "assistant", "no number"),
    (None, 0, "assistant", "no conversation"),
    (4, 0, "assistant", "x" * 100_000),
]
CONVERSATIONS = "conv_id long, turn long, role string, text string"


def test_chat_examples_read_back(spark):
    table = spark.createDataFrame([(*t, 0) for t in TURNS], CONVERSATIONS + ", turns int")
    found = {r.conv_id: r for r in chat.example_digests(chat.expand_replies(table)).collect()}
    turns = defaultdict(list)
    for conv, turn, role, text in TURNS:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    assert found.keys() == turns.keys()
    for conv, rows in turns.items():
        rows.sort()
        loss = "".join(text for *_, role, text in rows if role == "assistant")
        got = found[conv]
        assert (got.n_turns, got.loss_chars, got.loss_sha256) == (len(rows), len(loss), sha256(loss))
        assert got.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for *_, role, text in rows))


def test_every_reply_has_all_turns_before_it(spark):
    table = spark.createDataFrame(TURNS[:7], CONVERSATIONS)
    examples = chat.expand_replies(table).orderBy("conv_id", "turns").collect()
    assert [(r.conv_id, r.turns) for r in examples] == [(1, 3), (1, 5), (1, 6), (2, 1)]
    first, second, rest, alone = examples
    assert first.text[first.loss_start : first.loss_stop] == "<\\/turn><\\/turn>\n\\#\\#\\#"
    assert second.text.startswith(first.text) and second.loss_start == second.loss_stop
    assert rest.loss_start is None and alone.loss_start is None
    assert chat.expand_replies(table.limit(0)).count() == 0


def plain_hits(text, items, window):
    hit, found = set(), set()
    for item, sequence in items:
        size = min(window, len(sequence))
        for j in range(len(sequence) - size + 1) if size else ():
            for k in range(len(text) - size + 1):
                if text[k : k + size] == sequence[j : j + size]:
                    hit |= set(range(k, k + size))
                    found.add(item)
    return sorted(hit), found


def test_automaton_finds_every_window():
    rng = random.Random(3)
    for _ in range(300):
        letters = [b"a", b"b", b"c"][: rng.choice([2, 3])]
        window = rng.choice([1, 3, 4])
        items = [(i, rng.choices(letters, k=rng.randint(0, 12))) for i in range(rng.randint(0, 5))]
        automaton = decontaminate.ItemAutomaton(items, window)
        for _ in range(6):
            text = rng.choices([*letters, b"z"], k=rng.randint(0, 25))
            spans, found = automaton.matches(text)
            assert ([i for a, b in spans for i in range(a, b)], found) == plain_hits(text, items, window)


@pytest.mark.parametrize("block_words", [100_000, 40])
def test_contaminated_documents(spark, block_words):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([30, 5, 13, 60, 1])]
    items += [(9, items[0][1].upper()), (10, None), (11, "  ..."), (None, items[3][1])]
    filler = " ".join(rng.choices(["é1", "Ünd", "x"], k=700))
    docs = [
        (1, items[0][1]),
        (1, filler),
        (2, filler + " " + items[2][1]),
        (3, filler[:400] + "; " + items[3][1].replace(" ", " -\n")),
        (4, None),
        (5, ""),
        (None, items[1][1] + "!"),
        (6, " ".join(items[0][1].split()[:12])),
        (6, " ".join(items[0][1].split()[:12])),
        (7, items[0][1] + " " + items[3][1]),
    ]
    docs = spark.createDataFrame([(*d, "", 1) for d in docs], "doc_id long, text string, content string, n_hit int")
    items_table = spark.createDataFrame(items, "item_id long, text string")
    sequences = [(i, decontaminate.words((t or "").encode())) for i, t in items if i is not None]
    found = decontaminate.find_passages(docs, items_table, block_words=block_words).collect()
    want = []
    for row in docs.collect():
        text = decontaminate.words((row.text or "").encode())
        hit, ids = plain_hits(text, sequences, 13)
        want.append((row.doc_id or 0, len(text), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(text)))
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in found) == sorted(want)
    left = decontaminate.drop_contaminated(docs, items_table, block_words=block_words)
    assert left.columns == docs.columns
    assert left.count() == sum(not w[-1] for w in want)


@pytest.mark.parametrize("block_words", [100_000, 4])
def test_items_without_id_count(spark, block_words):
    docs = spark.createDataFrame([(1, "so a b c d"), (2, "e f"), (3, "none")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b c d"), (7, "e f"), (8, "g h i")], "item_id long, text string")
    found = decontaminate.find_passages(docs, items, block_words=block_words).collect()
    assert sorted((r.doc_id, r.n_hit, r["items"], r.contaminated) for r in found) == [
        (1, 4, [], True),
        (2, 2, [7], True),
        (3, 0, [], False),
    ]


def test_no_items_leave_all_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_contaminated(docs, items).count() == 2
    assert decontaminate.find_passages(docs.limit(0), items).count() == 0


def test_cut_passages():
    text = "Keep this, but the Answer is 42 -- not. End"
    assert decontaminate.cut_passages(text, [(3, 7)]) == "Keep this, but  -- not. End"
    assert decontaminate.cut_passages("é a b", [(0, 3)]) == ""
    assert decontaminate.cut_passages("a b c d e", [(0, 4), (1, 2)]) == " e"


@pytest.mark.parametrize("block_words", [100_000, 4])
def test_documents_without_their_passages(spark, block_words):
    docs = [(1, "So: A b, c d! End", 5), (1, "So: A b, c d! End", 6), (None, "é e f", 7), (2, None, 8), (3, "none", 9)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, content int")
    items = spark.createDataFrame([(4, "a b c d"), (7, "e f")], "item_id long, text string")
    left = decontaminate.drop_passages(docs, items, block_words=block_words)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=lambda r: r[2]) == [
        (1, "So: ! End", 5),
        (1, "So: ! End", 6),
        (None, "é ", 7),
        (2, None, 8),
        (3, "none", 9),
    ]


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    return byte_tokens.ByteTokens(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "The", "é", " ", "  ", "\n", "\t", "'s", "12", "!?", "\xa0", "日本", "<|endoftext|>", "\x1c"]), max_size=14))
def test_word_by_word_ids_equal_the_tokenizer(encoders, parts):
    fast, plain = encoders
    ids = fast.encode("".join(parts))
    assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == plain.encode("".join(parts), add_special_tokens=False).ids


@pytest.mark.parametrize("group_pieces", [30_000, 9])
def test_packed_pieces_rebuild_every_document(spark, encoders, group_pieces):
    texts = ["", None, "one", "two words", "long text " * 300, "x " * 40, "one"] + [f"text {i} " * (i % 9) for i in range(60)]
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    pieces = packing.token_pieces(docs, sequence_tokens=64, keep_ids=True)
    rows = packing.pack(pieces, sequence_tokens=64, group_pieces=group_pieces).collect()
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    wanted = sorted(encoders[1].encode(t or "", add_special_tokens=False).ids + [0] for t in texts)
    assert sum(r.length for r in rows) == sum(map(len, wanted))
    long = sorted((r.start, r.ids) for r in rows if r.doc_id == 2 and (r.piece or r.length == 64 or r.start))
    assert all(len(ids) == 64 for start, ids in long if start)
    bound = -(-sum(map(len, wanted)) // 64)
    assert len(sequences) <= bound * (1.05 if group_pieces > 9 else 1.3) + 1


def test_local_search_saves_bins():
    # Best fit opens a third bin here; exchanging 5 for 4 empties it.
    lengths = np.array([6, 5, 4, 3, 2])
    bins = np.array([0, 1, 2, 1, 0])
    better = packing.empty_bins(lengths, bins, 10)
    assert len(set(better.tolist())) == 2
    assert max(np.bincount(better, lengths)) <= 10


def test_nothing_to_pack(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs).count() == 0


def test_pipeline_keeps_clean_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, mid_dir).cache()
        assert docs.columns == columns
        assert docs.count() <= before
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality = 1")
    everything = spark.read.parquet(f"{mid_dir}/documents.parquet")
    # Texts labelled good that are neither copies nor contaminated stay.
    good = exact_dedup.drop_copies(everything).join(labels, "doc_id", "left_semi")
    good = decontaminate.drop_contaminated(good, spark.read.parquet(f"{mid_dir}/benchmark.parquet"))
    assert good.join(docs, "doc_id", "left_anti").count() <= 0.05 * good.count()
    packed = packing.pack_documents(docs)
    assert packed.select("doc_id").distinct().count() == docs.count()
    again = corpus_pipeline.run(spark, mid_dir)
    assert again.agg(F.sum("length")).first() == packed.agg(F.sum("length")).first()


def test_search_halves_what_best_fit_wastes():
    """Three pieces fill every sequence exactly; best fit needs far more sequences."""
    rng = np.random.default_rng(0)
    a, b = rng.integers(520, 760, (2, 1000))
    lengths = np.concatenate([a, b, 2048 - a - b])
    bins = packing.packed(lengths, 2048)
    assert np.bincount(bins, lengths).max() <= 2048
    waste, before = len(np.unique(bins)) - 1000, len(np.unique(packing.best_fit(lengths, 2048))) - 1000
    assert 2 * waste < before + 5


def test_full_bins_by_exchange():
    """One bin lacks 1 and the other holds a piece longer by 1."""
    lengths, bins = np.array([6, 3, 4, 2]), np.array([0, 0, 1, 1])
    found = packing.fill_up(lengths, bins, 10)
    assert sorted(np.bincount(found, lengths)) == [5, 10]


def test_very_long_white_space_is_packed(spark):
    """More than the fast encoder's pattern can take."""
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b"), (2, "\n" * 700_000), (3, "text")], "doc_id long, text string")
    lengths = {r.doc_id: r.n for r in packing.pack_documents(docs).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    slow = Tokenizer.from_file(os.path.join(byte_tokens.vocabulary_folder(), "byte_bpe_50k.json"))
    assert lengths == {r.doc_id: len(slow.encode(r.text, add_special_tokens=False).ids) + 1 for r in docs.collect()}
