"""URL filter, language, quality and decontamination operators."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revstar.llm.decontamination import contaminated
from revstar.llm.languages import identify_languages, train
from revstar.llm.perplexity import common_runs, marks, perplexities, rate_texts, score_quality, text_pieces
from revstar.llm.perplexity import train as train_pieces
from revstar.llm.url_filter import FilterCascade, filter_urls, hosts_naming
from tests.llm.conftest import make_words

LETTERS = {"aa": "abcdef", "gg": "ghijkl", "ru": "абвгде"}


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("cast(key as int) % 7 = 0")
    cascade = FilterCascade(universe, listed)
    assert universe.where(cascade.contains(F.col("key")) != (F.col("key").cast("int") % 7 == 0)).count() == 0
    assert len(cascade.filters) > 1
    assert universe.where(FilterCascade(universe, listed.limit(0)).contains(F.col("key"))).count() == 0


def test_filter_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    expected = {
        "https://a.net/x?y=/en/": ("a.net", "/x", "net/", "block"),
        "http://Sub.EXAMPLE.net/en/1#t": ("sub.example.net", "/en/1", "example.net/en/", "allow"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://casino.org/de/": ("casino.org", "/de/", None, "block"),
        "http://good.org?to=http://b.net/": ("good.org", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "x", "y") for i, url in enumerate(expected)] + [(0, "https://a.net/x?y=/en/", "x", "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string, key string")
    found = filter_urls(pages, rules, hosts_naming(pages, ["casino"])).collect()
    assert len(found) == len(rows)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == dict(enumerate(expected.values()))
    assert filter_urls(pages.limit(0), rules, hosts_naming(pages.limit(0), ["casino"])).count() == 0


def test_languages_and_their_spans(spark, no_docs):
    texts = [(i, " ".join(make_words(i, 60, LETTERS[lang])), lang) for i, lang in enumerate(list(LETTERS) * 20)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    model = train(docs.where("doc_id < 45"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == lang and found[i].score > 0.95 for i, _, lang in texts)
    first, second = " ".join(make_words(90, 20, LETTERS["aa"])), " ".join(make_words(91, 40, LETTERS["gg"]))
    odd = spark.createDataFrame([(1, f"{first}. {second}"), (2, None), (3, ""), (4, "12 !?")], "doc_id bigint, text string")
    mixed, *rest = identify_languages(odd, model).orderBy("doc_id").collect()
    assert mixed.lang_pred == "gg" and 0.5 < mixed.score < 0.8
    assert [tuple(s) for s in mixed.spans] == [(0, len(first), "aa"), (len(first) + 2, len(second), "gg")]
    assert [(r.lang_pred, r.score, r.spans) for r in rest] == [("und", 0.0, [])] * 3
    assert not train(no_docs).languages
    assert {r.lang_pred for r in identify_languages(docs, train(no_docs)).collect()} == {"und"}


def test_quality_separates_unlike_text(spark, no_docs, odd_docs):
    good = [(i, " ".join(make_words(i, 150, "abcd")), "aa") for i in range(600)]
    bad = [(1000 + i, " ".join(make_words(i, 150, "wxyz#%")), "aa") for i in range(10)]
    docs = spark.createDataFrame(good + bad + [(2000, None, None)], "doc_id bigint, text string, lang string")
    trusted = spark.range(0, 600, 2).toDF("doc_id")
    found = {r.doc_id: r for r in score_quality(docs, trusted).collect()}
    held_out = [found[i].kept for i in range(1, 600, 2)]
    assert sum(held_out) >= 0.85 * len(held_out)
    assert not any(found[1000 + i].kept for i in range(10))
    assert len(found) == 611 and found[2000].perplexity > 1
    assert score_quality(odd_docs, trusted.limit(0)).where("kept").count() == odd_docs.count()
    assert score_quality(no_docs, trusted).count() == 0


def test_perplexity_equals_plain_kneser_ney(spark):
    texts = [" ".join(make_words(i, 12, "abcаъ")) for i in range(12)]
    docs = spark.createDataFrame([(i, "aa", t) for i, t in enumerate(texts + texts[:1] + [None])], "doc_id bigint, lang string, text string")
    runs = lambda text: list(zip(*(text_pieces(text).tolist()[i:] for i in range(3))))
    counts = {3: Counter(g for t in texts[:8] for g in runs(t))}
    for k in (2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    off = {}
    for k, table in counts.items():
        n1, n2, n3, n4 = (sum(n == i for n in table.values()) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        off[k] = [0.5, 0.75, 0.9] if not (n1 and n2 and n3) else [
            min(max(d, 0.01), i + 1) for i, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3))]

    def probability(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        k = len(gram)
        after = {g: n for g, n in counts[k].items() if g[:-1] == gram[:-1]}
        lower = probability(gram[1:])
        if not after:
            return lower
        taken = {g: off[k][min(n, 3) - 1] for g, n in after.items()}
        return (after.get(gram, 0) - taken.get(gram, 0) + sum(taken.values()) * lower) / sum(after.values())

    found = {r.doc_id: r.perplexity for r in perplexities(docs, *train_pieces(docs.where("doc_id < 8"))).collect()}
    expected = [math.exp(-sum(math.log(probability(g)) for g in runs(t)) / len(runs(t))) for t in texts + texts[:1] + [None]]
    assert found == pytest.approx(dict(enumerate(expected)))


def test_only_rare_runs_are_joined_to_the_model(spark, odd_docs):
    docs = odd_docs.select("doc_id", F.lit("aa").alias("lang"), "text")
    model, every = train_pieces(docs.where("doc_id % 2 = 0"))
    scores = lambda most: sorted((r.doc_id, r.perplexity) for r in perplexities(docs, model, every, most).collect())
    expected = [pytest.approx(row) for row in scores(10**6)]
    assert scores(0) == expected and scores(500) == expected
    sent = lambda most: rate_texts(docs, *common_runs(model, most), marks(model)).agg(F.sum(F.size("other"))).first()[0]
    assert sent(10**6) < 0.01 * sent(0)
    assert len(common_runs(model, 500)[0]) <= 500


@pytest.mark.parametrize("per_index", [3, 1000])
def test_decontamination(spark, no_docs, per_index):
    rng = random.Random(4)
    vocabulary = make_words(7, 3000, "abcdefghijklm")
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.randint(8, 50)), text(3) if i % 2 else None) for i in range(10)]
    docs, expected = [], set()
    for i in range(60):
        words = text(rng.choice([30, 400, 3000])).split(" ")
        if i % 3 == 0:
            item = items[i // 3 % 10]
            words[rng.randrange(len(words))] = f"{item[1].upper()}, {item[2] or ''}!"
            expected.add((i, item[0]))
        elif i % 3 == 1:
            words[5] = " ".join(items[i % 10][1].split()[: len(items[i % 10][1].split()) // 2])  # half an item
        docs.append((i, " ".join(words)))
    docs += [(100, None), (101, "")]
    items += [(50, None, None), (51, "", " ")]
    found = contaminated(spark.createDataFrame(docs, "doc_id bigint, text string"),
                         spark.createDataFrame(items, "item_id bigint, question string, answer string"),
                         items_per_index=per_index)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert contaminated(no_docs, spark.createDataFrame(items, "item_id bigint, question string, answer string")).count() == 0


def test_decontamination_ignores_case_in_all_scripts(spark):
    question, answer = "él señaló über größe ñandú être où économie à évian", "привет ça οδός"
    docs = [(1, f"{question} {answer}".upper()), (2, f"{question} {answer}".title()), (3, question.upper())]
    found = contaminated(spark.createDataFrame(docs, "doc_id bigint, text string"),
                         spark.createDataFrame([(7, question, answer)], "item_id bigint, question string, answer string"))
    assert {(r.doc_id, r.item_id, r.question_overlap, r.answer_overlap) for r in found.collect()} == {(1, 7, 1, 1), (2, 7, 1, 1)}


def test_decontamination_finds_short_items_with_one_word_edited(spark):
    words = make_words(8, 400, "abcdefghijklm")
    items = [(0, words[:9], words[9:12]), (1, words[20:26], words[26:28]), (2, words[40:43], words[43:52]), (3, words[60:66], [])]
    docs, expected = [], set()
    for item_id, question, answer in items:
        for at in range(len(question + answer)):
            for edit in ([], ["edited"], ["put", (question + answer)[at]]):
                text = question + answer
                docs.append((len(docs), " ".join(words[100:150] + text[:at] + edit + text[at + 1:] + words[150:200])))
                expected.add((len(docs) - 1, item_id))
        if answer:  # one part alone is no leak
            docs += [(len(docs) + i, " ".join(words[200:250] + part + words[250:300])) for i, part in enumerate((question, answer))]
    found = contaminated(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(
        [(i, " ".join(q), " ".join(a)) for i, q, a in items], "item_id bigint, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rows = [(i, " ".join(make_words(i, 80)), "aa", "s", 1) for i in range(30)]
    rows += [(40, rows[3][1], "aa", "s", 1), (41, rows[4][1] + " more", None, None, None), (42, None, "aa", "s", 0),
             (43, "123 456", "aa", "s", 7), (44, rows[5][1] + " " + " ".join(make_words(99, 20)), "aa", "s", 1),
             (45, rows[6][1] + " " + " ".join(make_words(98, 16)), "aa", "s", 1)]  # 76 of 92 word runs shared
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(make_words(99, 20)))], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.collect()})
    every = set(range(30)) | {40, 41, 44, 45}
    assert kept == [every, every - {40}, every - {40, 41, 45}, every - {40, 41, 44, 45}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept[-1]
