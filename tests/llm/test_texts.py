"""Text operators against brute force, exact round trips and the tokenizer's own library. All texts
are made up for the tests."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from aloft.llm import chat, decontaminate, main_text, perplexity, piece_bpe, pseudo_likelihood, quality
from aloft.llm.url_rules import RULES, Rule, RuleSweep, reversed_host

PARTS = st.lists(st.sampled_from([
    "<", "[", "\\", "|", "s>", "/s>", "INST]", "<SYS>>", chat.END, chat.TURN, chat.TEXT, "a\n"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a<|b"]), PARTS), max_size=4))
@settings(max_examples=300, deadline=None)
def test_formatted_turns_read_back(turns):
    text, spans = chat.format_turns(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescaped(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]
    assert all("</s>" not in chat.escaped(t) and "<|" not in chat.escaped(t) for _, t in turns)


@pytest.fixture(scope="module")
def coders():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(piece_bpe.default_model(), "rb") as file:
        model = file.read()
    return piece_bpe.PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize("text", [
    "", " ", "   a  b ", " " * 67 + "x", "\n\n a\n  b", "▁▁ a", "a" * 3000, "日本語 ①é\x00", "<s></s><0x0A><unk>", "The end.\nStart"])
def test_encodes_like_the_library(coders, text):
    own, library = coders
    assert own.encode(text).tolist() == library.encode(text)
    assert own.decode(own.encode(text)) == library.decode(library.encode(text)) == text.replace("▁", " ")


@given(st.text(st.sampled_from("  \n\tabcdeinrst.,éß日①01ABC▁-<>"), max_size=60))
@settings(max_examples=500, deadline=None)
def test_encodes_any_text_like_the_library(coders, text):
    assert coders[0].encode(text).tolist() == coders[1].encode(text)


@given(st.lists(st.integers(3, 31999), max_size=12))
@settings(max_examples=300, deadline=None)
def test_decodes_any_ids_like_the_library(coders, ids):
    assert coders[0].decode(ids) == coders[1].decode(ids)


def test_words_stay_right_when_the_memory_is_full(coders, monkeypatch):
    monkeypatch.setattr(piece_bpe, "REMEMBERED", 3)
    monkeypatch.setattr(piece_bpe, "REMEMBERED_PAIRS", 5)
    text = "some words come back and some other words do not come back at all"
    assert coders[0].encode(text * 3).tolist() == coders[1].encode(text * 3)


def test_passages_match_brute_force():
    rng = np.random.default_rng(4)
    text = lambda n: " ".join(rng.choice(["a", "B", "c,", "é", "É"], n))
    items = [(str(i), text(n).encode()) for i, n in enumerate([14, 12, 3, 1, 0, 30])] + [(None, b"x y z"), ("9", None)]
    sets, w = decontaminate.pattern_sets(items, 4), decontaminate.words_of
    for doc in [text(n) for n in (0, 1, 3, 50, 400)] + [None, "x Y z"]:
        words, hit, found = w(doc and doc.encode()), set(), set()
        for item, own in items:
            size = min(4, len(w(own)))
            for window in {tuple(w(own)[i : i + size]) for i in range(len(w(own)) - size + 1)} if size else ():
                for at in range(len(words) - size + 1):
                    if tuple(words[at : at + size]) == window:
                        hit.update(range(at, at + size))
                        found.add(item)
        n, spans, names = decontaminate.search_text(doc and doc.encode(), sets)
        assert (n, {i for a, b in spans for i in range(a, b)}, names) == (len(words), hit, sorted(found - {None}))


def test_rules_count_repeated_words():
    assert perplexity.text_rules("a b c a b c d é#".encode()) == (8, 9, 1, 0, 6)
    assert perplexity.text_rules(b"x y\nx y\n\n") == (4, 4, 0, 1, 0)
    assert perplexity.text_rules(None) == (0, 0, 0, 0, 0)


def model_of(texts):
    return perplexity.kneser_ney(*np.unique(np.concatenate([np.unique(perplexity.character_runs(t.encode())) for t in texts]), return_counts=True))


def test_kneser_ney_sums_to_one():
    text = "".join(np.random.default_rng(0).choice(list("abcdé д"), 20_000))
    model, bits = model_of([text]), perplexity.BITS
    for context in (0, int(perplexity.character_runs(text[:9].encode())[-1]) >> bits, 2**40 + 7):  # the last was never seen
        every = np.arange(perplexity.SYMBOLS) + (context << bits)
        assert np.exp(model.log_probabilities(every).astype(float)).sum() == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("words", ["кошка сидела на старом ковре и смотрела как собака спит у двери", "η γάτα κοιμάται πάνω στο παλιό χαλί του σπιτιού"])
def test_shuffled_letters_are_less_likely_in_any_script(words):
    rng = np.random.default_rng(8)
    text = lambda: " ".join(rng.choice(words.split(), 60))
    model, own = model_of([text() for _ in range(50)]), text()
    mixed = "".join(rng.permutation(list(own)))
    score = lambda t: float(model.log_probabilities(perplexity.character_runs(t.encode())).mean())
    assert score(own) > score(mixed) + 2


@pytest.mark.parametrize("words", [
    "the cat sat on the mat and the dog sat on the log", "кошка сидела на старом ковре и смотрела как собака спит у двери",
    "猫坐在垫子上看着狗睡觉"])
def test_network_prefers_texts_like_those_it_saw(words):
    text = words.encode() + b" "
    weights, rng = pseudo_likelihood.first_weights(), np.random.default_rng(1)
    own = pseudo_likelihood.token_slots(text * 3)
    for _ in range(40):
        pseudo_likelihood.train_on([own] * 20, weights, 0.1, rng)
    none = pseudo_likelihood.token_slots(None)
    good, mixed, empty = pseudo_likelihood.Scorer(weights).log_likelihoods([own, rng.permutation(own), none])
    assert good > mixed + 5 and empty == 0


@given(st.lists(st.sampled_from(["ab", "naïve", "x" * 70, "Ж7", "語", ",", "€"]), max_size=30))
def test_tokens_have_slots_of_their_own(tokens):
    alone = [pseudo_likelihood.token_slots(t.encode()).tolist() for t in tokens]
    assert all(len(slots) == 1 and 0 < slots[0] < pseudo_likelihood.SLOTS for slots in alone)
    assert pseudo_likelihood.token_slots(" \n".join(["", *tokens, ""]).encode()).tolist() == sum(alone, [])


def test_long_texts_are_split_between_tokens():
    text = b"some words of a long text, " * 30_000
    assert (pseudo_likelihood.token_slots(text) == np.tile(pseudo_likelihood.token_slots(text[:27]), 30_000)).all()


@given(st.lists(st.one_of(st.none(), st.text(max_size=12), st.sampled_from(["naïve ", " x", "Ж", "é" * 9, "w " * 40])), max_size=12))
def test_texts_split_together_have_the_slots_of_each(texts):
    texts = [None if t is None else t.encode() for t in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pseudo_likelihood, "PIECE", 40)
        together = pseudo_likelihood.slots_of_texts(texts)
    assert [s.tolist() for s in together] == [pseudo_likelihood.token_slots(t).tolist() for t in texts]


def test_texts_split_together_take_few_passes(monkeypatch):
    passes, split = [], pseudo_likelihood._piece_slots
    monkeypatch.setattr(pseudo_likelihood, "_piece_slots", lambda text: passes.append(len(text)) or split(text))
    assert len(pseudo_likelihood.slots_of_texts([b"a short text"] * 5_000)) == 5_000
    assert len(passes) == 1


def test_quality_model_learns_without_negatives():
    rng = np.random.default_rng(2)
    good = lambda: " ".join(rng.choice("some plain words of a quiet text that goes on".split(), 60)).encode()
    bad = lambda: " ".join(rng.choice(["###", "BUY!!", "$$$", "NOW!!"], 60)).encode()
    rows = lambda texts: np.stack([quality.text_features(t) for t in texts])
    model = quality.fit_quality(rows([good() for _ in range(400)]), rows([good() if i % 4 else bad() for i in range(400)]))
    assert model.prior == pytest.approx(0.75, abs=0.12)
    assert (model.score(rows([good() for _ in range(50)])) > 0.5).all()
    assert (model.score(rows([bad() for _ in range(50)])) < 0.3).all()
    assert np.isfinite(model.score(rows([None, b"", b" ", b"\n"]))).all()


PAGE = """<html><head><title>t</title></head><body class="has-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div id="cookie-notice">We use cookies on this page.</div>
<article><h1>Tea &amp; cake</h1><p>A  long\n<b>paragraph</b> about tea<br>and about the cake that one has with it.<p>Short.
<form>Mail <input></form><script>x()</script></article><section class="comments"><p>I like cake a lot, and said so in many
words.</p></section><footer>&copy; us</footer>"""


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE) == (
        "Tea & cake\n\nA long paragraph about tea and about the cake that one has with it.\n\nShort.")
    assert main_text.main_text(None) == main_text.main_text("<nav>x</nav>") == ""


def test_unmarked_paragraphs_stay_with_their_neighbours():
    long = "A sentence of an article that says something, at some length, about tea and about cake. " * 3
    menu = "".join(f"<li><a href='/{i}'>Entry {i}</a></li>" for i in range(6))
    html = f"<ul>{menu}</ul><div><p>{long}</p><p>And so on</p><p>{long}</p></div>"
    blocks = main_text.page_blocks(html)
    costs, edges = main_text.page_graph(blocks, main_text.PLAIN_COSTS)
    assert main_text.main_text(html) == "\n\n".join([long.strip(), "And so on", long.strip()])
    assert not main_text.minimum_cut(costs, [])[7], "without edges the short paragraph goes"
    marked = main_text.page_graph(main_text.page_blocks(PAGE), main_text.PLAIN_COSTS)
    assert main_text.minimum_cut(*marked) != main_text.minimum_cut(marked[0], [])


def test_costs_learned_from_marked_pages_hold_on_unmarked_ones():
    rng = np.random.default_rng(8)
    text = lambda n: " ".join(rng.choice("tea cake, cup. milk and with some".split(), n))
    links = lambda: "".join(f"<li><a href='/'>{text(2)}</a></li>" for _ in range(5))
    body = lambda: "".join(f"<p>{text(40)} end.</p>" for _ in range(4))
    pages = [f"<nav>{links()}</nav><article>{body()}</article>" for _ in range(60)]
    weights = main_text.weights_of(main_text.label_moments(pages[:30]))
    for page in pages[30:]:
        bare = page.replace("nav>", "div>").replace("article>", "div>")
        assert main_text.main_text(bare, weights) == main_text.main_text(page, weights) != ""
    assert (main_text.weights_of(main_text.label_moments([None, "", "<p>x"])) == main_text.PLAIN_COSTS).all()


@pytest.mark.parametrize("page", [
    lambda i: f"<p>{'word ' * (i * 7919 % 60)}x</p>",
    lambda i: f"<p>{'word ' * (24 if i < 79_000 else 1)}x</p>",
    lambda i: f"<li><a href='/'>{i}</a><div>{'word ' * 30}",
])
def test_work_grows_with_the_blocks_of_a_page(page):
    start = time.process_time()
    main_text.main_text("".join(map(page, range(80_000))))
    assert time.process_time() - start < 40


def test_minimum_cut_is_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(40):
        costs = [tuple(map(float, rng.integers(0, 6, 2))) for _ in range(6)]
        edges = [(int(a), int(b), float(rng.integers(0, 4))) for a, b in rng.integers(0, 6, (8, 2)) if a != b]
        price = lambda x: sum(c[not own] for c, own in zip(costs, x)) + sum(p for a, b, p in edges if x[a] != x[b])
        least = min(price([i >> k & 1 == 1 for k in range(6)]) for i in range(64))
        assert price(main_text.minimum_cut(costs, edges)) == least


def test_rule_sweep_matches_every_rule():
    rules = [*RULES, Rule("block", "a.com", "/x"), Rule("allow", "b.a.com"), Rule("block", "m")]
    hosts = ["", "com", "a.com", "b.a.com", "c.b.a.com", "ba.com", "example.com", "www.example.com", "x.net", "net", "m", "xm"]
    sweep = RuleSweep(rules)
    for host in sorted(hosts, key=reversed_host):
        for path in ("", "/", "/x1", "/en/", "/es/a"):
            fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
            best = max(fit, key=lambda r: len(r.host + r.path), default=None)
            assert sweep.find(reversed_host(host), path) == best, (host, path)


def test_layouts_are_told_by_their_fields():
    index, known = chat.layout_index()
    for record, name, turns in [
        ({"id": 1, "messages": [{"role": "user", "content": "a"}]}, "messages", [("user", "a")]),
        ({"messages": [{"role": "user", "content": [{"type": "text", "text": "a"}]}]}, "message parts", [("user", "a")]),
        ({"conversations": [{"from": "human", "value": "a"}]}, "conversations", [("user", "a")]),
        ({"prompt": "a", "completion": None}, "prompt", [("user", "a"), ("assistant", "")]),
        ({"instruction": "a", "input": "b", "output": "c"}, "instruction", [("user", "a\n\nb"), ("assistant", "c")]),
    ]:
        layout = index[chat.fingerprint(chat.field_paths(record) & known)]
        assert (layout.name, layout.turns(record)) == (name, turns)
