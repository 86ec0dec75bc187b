"""The scan for secrets, against plain patterns and every segmentation.  All credentials are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rivulet.llm import secret_scan
from rivulet.llm.byte_tokens import vocabulary_folder


@pytest.fixture(scope="module")
def cost():
    return secret_scan.public_words(vocabulary_folder())


def every_segmentation(cost, value):
    parts = [(a, b, bits + secret_scan.PATTERN_BITS) for a, b, bits in cost.patterns(value)]
    parts += [(i, i + 1, secret_scan.character_bits(c)) for i, c in enumerate(value)]

    def cheapest(start):
        return min((bits + cheapest(b) for a, b, bits in parts if a == start), default=0.0 if start == len(value) else 1e9)

    return cheapest(0)


def test_cost_is_that_of_the_cheapest_segmentation(cost):
    rng = random.Random(4)
    pieces = ["pass", "Monkey", "2019", "1999-12-31", "aaaa", "abab", "qwe", "zxcvb", "7", "X", "é", "p4ssw0rd"]
    for _ in range(60):
        value = "".join(rng.choices(pieces, k=3))[:14]
        assert cost.bits(value) == pytest.approx(every_segmentation(cost, value))


def test_patterns_make_values_cheap(cost):
    for cheap, dear in [
        ("sunshine", "sxnqhwne"), ("20190412", "73190458"), ("abcabcabcabc", "abcqxzmwkrtv"), ("qwertyuiop", "qmeztbuxop"), ("P4ssword", "P4zkwqrd"),
    ]:
        assert cost.bits(cheap) + 4 < cost.bits(dear)
    assert cost.bits("changeme") < secret_scan.MIN_BITS < cost.bits("k7#Vq9!xZp2m")
    assert cost.bits("") == 0


def test_long_values_take_linear_time(cost):
    assert cost.bits("a" * 200_000) < 40
    assert cost.bits("aB3$xQ" * 30_000 + "z") < 60


def test_secrets_where_credentials_belong(cost):
    text = "the password is Vq9xZp2mKw7T, not changeme. postgres://app:kW8vRt2LmQ@db/x and password is sunshine now"
    found = [text[a:b] for a, b, _ in secret_scan.secret_spans(text, cost)]
    assert found == ["Vq9xZp2mKw7T", "kW8vRt2LmQ"]


def plain_spans(text):
    found = []
    for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, m.end(), "assign"))
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_spans_of_odd_texts(spark):
    texts = [
        None, "", "é Token = 'abc.def' secret:x password=12345", "AKIA" + "Q7" * 10 + " AKIAAKIA", "f" * 23 + " " + "0a" * 12,
        "API_KEY: \"" + "9f" * 20 + "\"", "token" + " " * 50_000, "secret=" + "ab1" * 50_000, "passwd==== token:token:token:abcdef",
    ]
    docs = spark.createDataFrame([(t, 1) for t in texts] * 2, "text string, spans int")
    rows = docs.select("text", secret_scan.found_secrets(F.col("text")).alias("found")).collect()
    assert len(rows) == 2 * len(texts)
    for text, found in rows:
        base = ",".join(f"{s.kind}:{s.start}:{s.stop}" for s in found if s.kind != "secret")
        assert base == plain_spans(text or "")


def test_documents(spark, small_dir):
    found = secret_scan.document_secrets(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert found.count() == docs.count()
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
