"""Corpus jobs on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest

from aloft.llm import (
    chat,
    decontaminate,
    language,
    line_dedup,
    main_text,
    near_dedup,
    perplexity,
    piece_bpe,
    pseudo_likelihood,
    source_divergence,
    spelling,
    url_rules,
)
from aloft.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def documents(spark, rows):
    """``rows`` of (doc_id, source, text), with columns whose names clash with results."""
    return spark.createDataFrame([(*r, "en", 0, "x") for r in rows],
                                 "doc_id long, source string, text string, lang string, n_chars int, kept string")


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (50, 51), (51, 50)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}, 50: 50, 51: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_link_at_three_quarters(spark):
    base = WORDS[:200]
    near = [*base[:100], "other", *base[101:]]
    far = [*base[:60], *WORDS[200:340]]
    rows = [(5, "a", " ".join(base)), (3, "b", " ".join(base).upper()), (9, "a", " ".join(near)), (2, "a", " ".join(far)),
            (7, "a", None), (8, "a", ""), (1, "a", "two words"), (4, "b", "Two  words"), (5, "a", " ".join(base)), (None, "a", "x")]
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(documents(spark, rows)).collect()}
    assert found == {(5, 196, 3), (3, 196, 3), (9, 196, 3), (2, 196, 2), (7, 0, 7), (8, 0, 8), (1, 1, 1), (4, 1, 1), (None, 1, None)}


def groups_by_comparison(texts):
    """Smallest id reachable over links of three quarters, from comparing every two texts."""
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("quoted", [30, 120, 400])
def test_large_nodes_match_comparing_every_two_texts(spark, monkeypatch, quoted):
    monkeypatch.setattr(near_dedup, "SMALL_NODE", 40)
    rng, passage = np.random.default_rng(quoted), [f"p{i}" for i in range(quoted)]
    texts = {}
    for i in range(0, 450, 3):  # one passage in all; of three texts, two share most of the rest
        own = [f"v{x}" for x in rng.integers(0, 10**6, 100)]
        near = [*own[:95], *(f"v{x}" for x in rng.integers(0, 10**6, 5))]
        other = [f"v{x}" for x in rng.integers(0, 10**6, int(rng.integers(20, 150)))]
        texts |= {i + k: " ".join([*passage, *rest]) for k, rest in enumerate((own, near, other))}
    rows = documents(spark, [(i, "a", t) for i, t in texts.items()])
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(rows).collect()}
    assert found == groups_by_comparison(texts)


def test_one_row_of_each_group_stays(spark):
    text, other = " ".join(WORDS[:90]), " ".join(WORDS[200:260])
    rows = [(1, "a", text), (1, "a", text), (None, "b", text), (2, "a", other), (2, "a", text), (None, "a", None), (3, "a", "")]
    found = near_dedup.keep_one_of_each_group(spark, documents(spark, rows), "").collect()
    assert sorted(str(r.text) for r in found) == sorted(["", "None", text, other])


def test_lines_of_many_sites_stay_once(spark):
    rows = [(i, f"s{i}", f"own text {i}\nAll rights reserved.\nmore of {i}") for i in range(12)]
    rows += [(100 + i, f"s{i}", "copied page\nwith two lines") for i in range(12)]  # copies of a whole document
    rows += [(200, None, None), (201, None, ""), (202, "s1", "All rights reserved.")]
    found = {r.doc_id: r for r in line_dedup.remove_boilerplate(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert found[0].text == rows[0][2] and found[5].text == "own text 5\nmore of 5"
    assert found[105].text == "copied page\nwith two lines"
    assert (found[200].text, found[201].text, found[202].text, found[202].n_removed_lines) == (None, "", "", 1)


def test_copies_and_repeats_do_not_hide_boilerplate(spark):
    footers = [f"Footer line {k}" for k in range(8)]  # together, so some of them have low hashes
    page = lambda i: [f"a long text of its own that stands on page {i} only, number {k} of {i}" for k in range(4)]
    rows = [(i, f"s{i}", "\n".join([*page(i), *footers, *["Back to top"] * 4])) for i in range(12)]
    copy = [f"one of many lines of an article that was copied, number {k}" for k in range(9)]
    rows += [(100 + i, f"s{i % 12}", "\n".join([*copy, f"copy {i}", footers[0]])) for i in range(60)]
    found = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(documents(spark, rows)).collect()}
    assert found[0] == rows[0][2]
    assert all(found[i] == "\n".join(page(i)) for i in range(1, 12))
    assert all(found[100 + i] == "\n".join([*copy, f"copy {i}"]) for i in range(60))


def test_short_pages_lose_boilerplate(spark):
    footers = ["Terms of use", "Privacy policy", "Contact the owner of this site", "All rights reserved."]
    rows = [(i, f"s{i}", "\n".join([f"Page {i}", *footers])) for i in range(40)]
    found = {r.doc_id: r for r in line_dedup.remove_boilerplate(documents(spark, rows)).collect()}
    assert found[0].text == rows[0][2]
    assert all((found[i].text, found[i].n_removed_lines) == (f"Page {i}", 4) for i in range(1, 40))


def test_bands_follow_labels_and_language(spark, tmp_path):
    rng = np.random.default_rng(5)
    noise = lambda n: ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(n)]
    text = lambda words, share: " ".join([*rng.choice(words.split(), 300 - int(300 * share)), *noise(int(300 * share))])
    first = "the cat sat on a mat and saw that old rat run from its house to another where it could hide till dawn came back"
    second = "ein hund lief durch den wald zum fluss und trank dort wasser bis der jäger kam um ihn nach hause zu holen"
    rows = [(i, "aa", text(first, i / 400)) for i in range(200)] + [(i, "aa", text(first, 1)) for i in range(200, 230)]
    rows += [(i, "bb", text(second, i % 100 / 400)) for i in range(300, 400)] + [(400, "bb", text(first, 0))]
    spark.createDataFrame(rows, "doc_id long, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(230)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in perplexity.document_rules(spark, str(tmp_path)).collect()}
    assert [i for i in range(230) if found[i].kept != (i < 200)] == []
    assert found[400].log_perplexity > found[300].log_perplexity + 0.5


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (1, "a", None), (None, None, " ".join(WORDS)), (2, "b", "")]])
def test_empty_tables_and_odd_rows(spark, rows):
    docs, n = documents(spark, rows), len(rows)
    items = spark.createDataFrame([(1, " ".join(WORDS[5:17])), (2, None)] if rows else [], "item_id long, text string")
    for block_chars in (10**6, 60):
        found = decontaminate.find_passages(docs, items, block_chars=block_chars).collect()
        assert len(found) == n and sum(r["items"] == ["1"] for r in found) == (n > 0)
    assert line_dedup.remove_boilerplate(docs).count() == near_dedup.near_duplicates(docs).count() == n
    assert perplexity.apply_rules(docs).count() == n
    assert piece_bpe.encode_texts(docs, piece_bpe.default_model()).count() == n
    weights = pseudo_likelihood.fit_network(docs, rounds=1)
    assert pseudo_likelihood.score_documents(docs, weights).count() == n
    pages = docs.withColumnsRenamed({"text": "html", "source": "url"})
    assert main_text.extract_main_text(pages, weights=main_text.fit_costs(pages)).count() == n == url_rules.judge_urls(pages, url_rules.RULES).count()
    assert chat.formatted_digests(docs.withColumnRenamed("source", "record"), "doc_id").count() == n


def test_urls_are_judged_over_several_sweeps(spark):
    urls = ["http://www.Example.com/en/x?q", "http://example.com/en/", "http://a.net/es/1", "http://b.org", "no url", None]
    pages = spark.createDataFrame([(i, u, "taken") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for chars in (10**6, 12):
        found = {r.page_id: (r.host, r.rule, r.verdict) for r in
                 url_rules.judge_urls(pages, url_rules.RULES, sweep_chars=chars).collect()}
        assert found == {0: ("www.example.com", "www.example.com/en/", "allow"), 1: ("example.com", "example.com/en/", "block"),
                         2: ("a.net", "net/es/", "block"), 3: ("b.org", None, "allow"), 4: ("", None, "allow"), 5: ("", None, "allow")}


def spelling_by_comparison(counts):
    """(word, form, root, n, n_near, form_n) from comparing every two words."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    close = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(close[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(close[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_spelling_variants_match_comparing_every_two_words(spark, seed):
    rng = np.random.default_rng(seed)
    counts = {"".join(rng.choice(list("aabé"), rng.integers(1, 7))): int(5 ** rng.integers(0, 7)) for _ in range(250)}
    counts |= {"x" * 3000: 1, "x" * 2999: 40}  # very long words
    table = spark.createDataFrame([(w, n, "own") for w, n in counts.items()], "word string, n long, form string")
    found = {tuple(r) for r in spelling.spelling_variants(table.repartition(7)).collect()}
    assert found == spelling_by_comparison(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße, strasse STRASSE; ab", None, "", "x1straße\nÀÉÎÕÜÿ-õõ " + "word " * 20_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r.word: r.n for r in spelling.word_counts(docs, min_chars=4, min_count=1).collect()}
    assert found == {"straße": 2, "strasse": 2, "ÀÉÎÕÜÿ": 1, "word": 20_000}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


def test_source_divergence_matches_sql(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        source = f"s{min(int(rng.integers(0, 12)), 5)}"  # one source holds half of the rows
        words = rng.choice(["the", "The", "of", "Éa", "éa", "x", "don", "#", "12", source, f"rare{i}"], rng.integers(0, 30))
        rows.append((" ".join(words), ["aa", "bb", None][int(rng.integers(0, 3))], source, i))
    rows += [(None, "cc", None, 0), ("", "cc", "s1", 0), ("lone words", "dd", "s1", 0), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term int")
    db = duckdb.connect()
    db.register("documents", pd.DataFrame(rows, columns=["text", "lang", "source", "term"]))
    expected = set(db.sql(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    assert len({r[0] for r in expected}) == 4
    for cells in (10**6, 8):  # one shard, and one for each term or so
        found = source_divergence.divergences(docs.repartition(3), shard_cells=cells).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert source_divergence.divergences(docs.limit(0)).count() == 0


def test_shares_do_not_overflow():
    counts, totals = np.array([2, 10**15, 7 * 10**14]), np.array([3 * 10**15])
    assert source_divergence.shares(counts, totals).tolist() == [1 + 10**9 * int(c) // (3 * 10**15) for c in counts]


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(6)
    parts = {"aa": "the ing ion and th er of st", "bb": "der die sch ung ein ich ß ge", "cc": "но ста ени при ого сть"}
    text = lambda lang, n: " ".join("".join(rng.choice(parts[lang].split(), 3)) for _ in range(n))
    rows = [(i, lang, text(lang, int(rng.integers(3, 60)))) for i in range(300) for lang in parts]
    odd = [(None, None, None), (1, None, ""), (1, None, "12 !"), (2, None, text("cc", 20_000)), (2, "bb", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "doc_id long, lang string, text string, score double")
    model = language.fit_on_documents(docs, rows=150)
    assert model.languages == ["aa", "bb", "cc"]
    new = [(lang, text(lang, 8)) for lang in parts for _ in range(60)]
    assert np.mean([a == b for (a, _), b in zip(new, model.predict([t for _, t in new])[0])]) > 0.98
    found = docs.select("text", language.predicted_language(docs["text"], model).alias("p")).collect()[-len(odd):]
    assert [r.p.lang_pred for r in found] == ["und", "und", "und", "cc", "und"]
    assert all(0 <= r.p.score <= 1 for r in found)
    none = language.fit_on_documents(docs.limit(0))
    assert docs.limit(0).select(language.predicted_language(docs["text"], none)).count() == 0
    assert none.predict(["some text"])[0] == ["und"]


def test_kernel_counts_shared_runs():
    a, b = language.text_runs("Abca"), language.text_runs("bcab")
    own = lambda t: {t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)}
    every = np.union1d(a, b)
    value = float(np.dot(*language.presence([a, b], every)))
    assert value == pytest.approx(len(own("abca") & own("bcab")) / np.sqrt(len(own("abca")) * len(own("bcab"))))
