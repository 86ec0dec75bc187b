"""Operators that look at one text at a time: quality, language, tokens, private data, main text."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import language, main_text, private_data, quality, token_counts


def test_quality_on_held_out_texts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = quality.document_quality(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    judged = found.where("held_out").join(labels, "doc_id")
    right, total = judged.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert total > 500
    assert right >= 0.98 * total


def test_quality_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train_on_labels(docs, none)
    assert model is None
    assert quality.keep_good(docs, model).count() == 2


def test_quality_of_odd_texts(spark):
    rng = np.random.default_rng(0)
    x = np.array([quality.text_features(bytes(rng.integers(97, 123, 50, dtype=np.uint8))) for _ in range(50)])
    model = quality.fit(x, x, 0.5)
    docs = spark.createDataFrame([(1, None, 0.1), (1, "", 0.1), (2, "a " * 100_000, 0.1)], "doc_id long, text string, score double")
    scores = [r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).collect()]
    assert len(scores) == 3 and scores[0] == scores[1]
    assert all(0 <= s <= 1 for s in scores)


def test_prior_of_a_known_mixture():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(2, 1, (4000, 3)), rng.normal(-2, 1, (1200, 3))
    assert quality.estimate_prior(good[:1200], np.concatenate([good[1200:], bad])[rng.permutation(4000)]) == pytest.approx(
        0.7, abs=0.08
    )


def every_cut(model, word, lang):
    if not word:
        return 1.0
    total = 0.0
    for i in range(1, len(word) + 1):
        if word[:i] in model.number:
            total += model.chance[model.number[word[:i]], lang] * every_cut(model, word[i:], lang)
        elif i == 1:
            total += model.chance[-1, lang] * every_cut(model, word[i:], lang)
    return total


def test_forward_pass_sums_all_cuts():
    model = language.LanguageModel(["▁", "a", "b", "ab", "▁a", "ba", "▁ab", "bab"], ["x", "y"])
    model.chance = np.random.default_rng(0).random(model.chance.shape)
    words = ["a", "ab", "abba", "bababcab"]
    want = [[every_cut(model, "▁" + w, lang) for lang in (0, 1)] for w in words]
    assert np.allclose(np.exp(model.word_scores(words)), want)


def test_language_of_held_out_texts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = language.document_languages(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    assert found.count() == docs.count()
    judged = found.where("held_out").join(docs, "doc_id")
    right, total = judged.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * total


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "the house of the king", "en"), (2, "das haus und der hof", "de"), (3, None, "en"), (None, "x", None)],
        "doc_id long, text string, lang string",
    )
    model = language.train(docs)
    texts = ["the king", "der hof", None, "", "12 ½ !", "日本語", "x" * 10_000, "THE KING"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    found = rows.select("text", language.identified(F.col("text"), model).alias("f")).select("text", "f.*").collect()
    by_text = {r.text: r for r in found}
    assert by_text["the king"].lang == by_text["THE KING"].lang == "en"
    assert by_text["der hof"].lang == "de"
    assert [by_text[t].lang for t in (None, "", "12 ½ !")] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found)
    assert language.train(docs.where("lang is null")) is None


def longest_match(word, pieces):
    rest, count = "▁" + word, 0
    while rest:
        fits = [n for n in range(len(rest), 0, -1) if rest[:n] in pieces]
        count += 1 if fits else len(rest[0].encode())
        rest = rest[fits[0] if fits else 1 :]
    return count


def test_token_counts_equal_greedy_matching():
    rng = random.Random(5)
    for _ in range(500):
        pieces = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 5))) for _ in range(rng.randint(0, 9))}
        pieces |= {"▁" + "".join(rng.choice("ab") for _ in range(rng.randint(0, 3))) for _ in range(rng.randint(0, 3))}
        counter = token_counts.PieceCounter(pieces)
        for _ in range(10):
            word = "".join(rng.choice("abcéx") for _ in range(rng.randint(0, 14)))
            assert counter[word] == longest_match(word, pieces)


def test_token_counts_of_a_table(spark):
    rows = spark.createDataFrame([(None,), ("",), (" \n",), ("ab ab\tzz",)], "text string").coalesce(1)
    found = rows.select(token_counts.token_count(F.col("text"), ["▁a", "b", "▁ab"]).alias("c")).select("c.*").collect()
    assert [tuple(r) for r in found] == [(0, 0), (0, 0), (0, 0), (3, 7)]


def plain_patterns(text):
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        if 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append((*m.span(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found)


def test_patterns_equal_plain_search():
    rng = random.Random(1)
    parts = ["@", ".", "a", "1", "0", "25", "4", "-", " ", "+", "_", "@", "(", ")", "é", "411111", "\n", ".1"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 24)))
        assert sorted(private_data.pattern_spans(text)) == plain_patterns(text)


def test_best_labels_equal_all_labels():
    tagger = private_data.WordTagger(labels=3)
    rng = np.random.default_rng(2)
    tagger.shape, tagger.follows = rng.normal(size=tagger.shape.shape), rng.normal(size=(3, 3))
    _, _, shapes, line = private_data.word_shapes(np.frombuffer(b"ab 12 = X9\n\none\na b c d e 7", np.uint8))
    score, got = tagger.scores(shapes, line), tagger.decode(shapes, line)
    for number in set(line.tolist()):
        at = np.nonzero(line == number)[0]
        grid = np.array(np.meshgrid(*[range(3)] * len(at))).reshape(len(at), -1)
        total = score[at[:, None], grid].sum(0) + tagger.follows[grid[:-1], grid[1:]].sum(0)
        assert got[at].tolist() == grid[:, total.argmax()].tolist()


def test_private_data_of_odd_texts(spark):
    # The keys, numbers and addresses are made up for this test.
    key = "3f9a0c7e24b86913faa02be47cd5810e6f7b25d1"
    texts = [None, "", f'é token = "{key}" and mail a.b@c.example', "plain words only", "9" * 5000, "a" * 50_000 + "@"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    found = rows.select(private_data.private_spans(F.col("text"), private_data.train()).alias("s")).collect()
    assert [[(s.kind, texts[i][s.start : s.stop]) for s in r.s] for i, r in enumerate(found)] == [
        [],
        [],
        [("secret", key), ("email", "a.b@c.example")],
        [],
        [],
        [],
    ]


def test_secrets_of_several_words_short_ones_and_beside_card_digits():
    # The keys and passwords are made up for this test.
    keys = {
        'api_key = "{}"': "5e1f7b9a-3c28-4d06-9f4b-82a7d0c3e615",
        'secret = "{}" and more': "tY7u/Kp2QwXe+R4sZ/Lm9VbNc0+Hd8Jg/F3a",
        "password: {}": "n4Vs81q",
        'token = "{}"': "ab4111111111111111cdef0123ab45cd67ef89ab",
    }
    texts = [line.format(key) for line, key in keys.items()]
    found = list(private_data.text_spans(texts, private_data.train()))
    for text, key, spans in zip(texts, keys.values(), found):
        assert [text[a:b] for a, b, kind, _ in spans if kind == "secret"] == [key]
    assert [texts[3][a:b] for a, b, kind, _ in found[3] if kind == "card"] == ["4111111111111111"]


def test_private_data_of_every_document(spark, odd_dir):
    found = {r.doc_id: r for r in private_data.document_private_data(spark, odd_dir).collect()}
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    assert len(found) == len(docs)
    order = {k: i for i, k in enumerate(("email", "ip", "card", "phone"))}
    for doc in docs:
        spans = sorted(plain_patterns(doc.text or ""), key=lambda s: (s[0], order[s[2]]))
        row = found[doc.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in spans).encode()).hexdigest()
        assert (row.n_email, row.n_phone) == tuple(sum(s[2] == k for s in spans) for k in ("email", "phone"))
        assert {f"{k}:{a}:{b}" for a, b, k in spans} <= set(row.spans.split(","))


MENU = "<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>"
STORY = "A long story, told in a few words that say what happened and why."


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<p>Only one", "Only one"),
        ("no <b>markup</b>  at\nall", "no markup at all"),
        (f"{MENU}<article><h1>A &amp; B</h1><p>Some<br>text here.<p>More <i>te</i>xt.</article><footer>me</footer>", "A & B\n\nSome text here.\n\nMore text."),
        (
            f"<body>{MENU}<div class=cookie-notice>We use cookies, which is a long story to tell everyone.</div>"
            "<div><h2>Title</h2><div><p>First long paragraph of the story.<p>Second long paragraph of it.</div>"
            "<div><p>Third paragraph in another part.</div></div>"
            "<div id=comments><p>What a wonderful article, I read it twice today.</div>",
            "Title\n\nFirst long paragraph of the story.\n\nSecond long paragraph of it.\n\nThird paragraph in another part.",
        ),
        ("<article><p>Text<script>if (a<b) '</p>'</script> goes on</article><form><p>Your long name and address</form>", "Text goes on"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<div class=content-sidebar-wrap>{MENU}<main><p>{STORY}</main><div class=sidebar>More</div></div>", STORY),
        (f"<article class='post has-sidebar'><p>{STORY}<div class=share>Tell it</div></article>", STORY),
        (f"<main><div class=no-comments><p>{STORY}</div></main>", STORY),
        (f"<form id=page>{MENU}<div><p>{STORY}</div><div class=newsletter>Your address</div></form>", STORY),
        (
            f"<div class=elementor-widget-theme-post-content><p>{STORY}<p>{STORY}</div>"
            "<div><article><h3><a href=/a>Next</a></h3>Soon.</article></div>",
            f"{STORY}\n\n{STORY}",
        ),
        (
            f"<body><h1>Title</h1><article><p>{STORY}<p>Short.<p>{STORY}</article><section><p>{STORY}</section>"
            "<div><a href=/a>One</a> <a href=/b>Two</a></div>",
            f"Title\n\n{STORY}\n\nShort.\n\n{STORY}\n\n{STORY}",
        ),
        (f"<article><p>{STORY}</article><div id=comments><article class=comment-body>{STORY * 2}</article></div>", STORY),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_main_text_of_every_page(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet")
    assert main_text.page_texts(spark, odd_dir).count() == pages.count()


#: Made up for the test.
PROSE = "This sentence is long enough to be part of the article, with many words. "


@pytest.mark.parametrize("name", ["related-work", "comments", "navigation", "notice-of-appeal", "social-history", "sharing-data"])
def test_sections_of_an_article_may_have_any_id(name):
    html = (
        f"<nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>{PROSE * 4}</p><section id='{name}'><h2 id='{name}'>Part</h2>"
        f"<p>Short.</p><p>{PROSE}</p></section><div class='comments'><p>{PROSE}</p></div></article><footer>End</footer>"
    )
    sentence = PROSE.strip()
    assert main_text.main_text(html) == "\n\n".join(["Title", " ".join([sentence] * 4), "Part", "Short.", sentence])


def test_densities_choose_the_text(monkeypatch):
    links = "".join(f"<p><a href=x>Another page about something {i}</a></p>" for i in range(9))
    html = f"<main><div>{links}</div><div><p>{PROSE * 3}</p><p>{PROSE * 2}</p></div></main>"
    article = "\n\n".join(" ".join([PROSE.strip()] * n) for n in (3, 2))
    assert main_text.main_text(html) == article
    monkeypatch.setattr(main_text, "density", lambda chars, tags, link_chars, link_tags, page_links: float(link_chars > 0))
    assert "Another page" in main_text.main_text(html)


def test_densities_of_random_pages():
    rng = random.Random(3)

    def element(depth):
        tag = rng.choice(["div", "section", "a", "span"])
        inside = [element(depth - 1) if depth and rng.random() < 0.6 else "x" * rng.randint(1, 40) for _ in range(rng.randint(1, 4))]
        return tag, inside

    def written(node):
        return node if isinstance(node, str) else f"<{node[0]}>{''.join(map(written, node[1]))}</{node[0]}>"

    def sizes(node, found):
        """Characters, tags, characters in links and links, counted for every element by itself."""
        place = len(found)
        found.append(None)
        below = [sizes(n, found) if not isinstance(n, str) else [len(n), 0, 0, 0] for n in node[1]]
        own = [sum(b[k] for b in below) for k in range(4)]
        if node[0] == "a":
            own[2:] = own[0], own[1] + 1
        found[place] = own
        return [own[0], own[1] + 1, *own[2:]]

    for _ in range(30):
        tree = ("div", [element(4), element(3)])
        want = []
        sizes(tree, want)
        assert main_text._sizes(main_text.PageTree(written(tree)))[1:] == want


@pytest.mark.parametrize(
    "html, text",
    [
        ("<![foo]>some text", "some text"), ("some text<![ x", "some text"), (f"a&#{'9' * 5000};b&#0000000065;", "a�bA"),
        ("text " + "<a " * 400_000, "text"), ("text" + "<a x='" * 200_000, "text"), ("text" + "<!--" * 200_000, "text"),
        ("<div>" * 20_000 + "text", "text"), ("<p it's>text", "text"), ("<script>x</script >text<style>p", "text"), ("1 < 2 <3", "1 < 2 <3"),
    ],
)
def test_broken_pages_are_read_once(html, text):
    began = time.process_time()
    assert main_text.main_text(html) == text
    assert time.process_time() - began < 5


def test_addresses_with_many_zeros(spark):
    """Made up: numbers with more digits than Python reads."""
    zeros = "0" * 5000
    docs = spark.createDataFrame([(f"{zeros}.1.1.1",), (f"1.{zeros}9.2.3",), (f"1.1.1.{zeros}999",), ("9" * 5000 + ".1.1.1",)], "text string")
    found = [r.s for r in docs.select(private_data.private_spans(F.col("text"), private_data.train()).alias("s")).collect()]
    assert [sum(s.exact and s.kind == "ip" for s in spans) for spans in found] == [1, 1, 0, 0]
