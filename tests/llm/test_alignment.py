"""Links between the tokens of two tokenizers, against a direct count."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from rivulet.llm import token_alignment
from rivulet.llm.byte_tokens import vocabulary_folder

# Made up for the test: white space of all kinds, marks of both tokenizers, and repeats.
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "the  two   spaces\nand\tmore ", " café 日本語 naïve 🙂", None, "",
    "a ▁ mark", "<|endoftext|> <s> </s> <0x0A> text", "x", "internationalisation of untokenizable words", " ", "a" * 5000,
    "The mat, the cat; 12345 67.89 don't", "\x1c odd \x85 spaces　here \r\n end", " " * 700 + "z",
]


def by_hand(texts):
    a = Tokenizer.from_file(os.path.join(vocabulary_folder(), "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(vocabulary_folder(), "piece_bpe_32k.model"))
    alphabet = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in alphabet]
    byte_of = {chr(x): x for x in alphabet} | {chr(256 + i): x for i, x in enumerate(others)}
    held, rows = Counter(), []
    for text in texts:
        groups = []
        if text:
            ids_a = a.encode(" " + text, add_special_tokens=False).ids
            ids_b = b.encode(text)
            parts_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
            parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(parts_a) == b"".join(parts_b) == b" " + text.encode():
                ends_a, ends_b = (np.cumsum([len(p) for p in parts]).tolist() for parts in (parts_a, parts_b))
                start_a = start_b = 0
                for end in sorted(set(ends_a) & set(ends_b)):
                    i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
                    groups.append((ids_a[start_a:i], ids_b[start_b:j]))
                    start_a, start_b = i, j
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        held.update(set(links))
        rows.append((groups, links))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    out = []
    for doc, (groups, links) in enumerate(rows):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        best = sum(held[p] == most[p[0]] for p in links)
        sizes = (sum(len(g[k]) for g in groups) for k in (0, 1))
        out.append((doc, *sizes, len(groups), len(links), best, sum(held[p] for p in links), digest))
    return out


def test_alignment_equals_a_direct_count(spark):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, segment string")
    want = by_hand(TEXTS)
    for segment_links in (token_alignment.SEGMENT_LINKS, 1):
        found = token_alignment.align_tokens(docs.repartition(3), segment_links=segment_links)
        assert sorted(map(tuple, found.collect())) == want


def test_alignment_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs).count() == 0


def test_merged_runs_know_each_first_id_s_highest_count():
    side = 1 << token_alignment.ID_BITS
    runs = [([side + 1, side + 2, 2 * side], [3, 1, 1]), ([side + 2, 3 * side], [2, 5])]
    found = token_alignment.merge_runs([tuple(map(np.array, run)) for run in runs])
    assert [list(x) for x in found] == [[7, 7, 3], [7, 11]]
