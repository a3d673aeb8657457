"""Chat formatting, language, mixing, personal data, URL and quality operators on small rows."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import chat_format, language_id, mixing, personal_data, quality_rules, queries, url_filter
from tests.llm import brute

# Made-up turns; some hold the template's own marks, and turns repeat or are missing.
TURNS = [
    (1, 0, "user", "### x </turn>\n"), (1, 1, "assistant", "<\\/turn> \\### <\\\\/turn>"), (1, 2, None, None),
    (2, None, "assistant", "last"), (2, 5, "assistant", ""), (2, 5, "a\\n\nb: ", "same turn"), (2, 1, "user", "\U0001f600 é"),
    (3, 0, "assistant", "a" * 50_000),
    *((4, k, ("user", "assistant")[k % 2], f"turn {k}") for k in range(70)),
]


def test_conversations_read_back_as_they_were(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    got = {tuple(r)[:5] for r in queries.conversation_digest(turns).collect()}
    assert got == brute.conversation_digest(TURNS)
    assert queries.conversation_digest(turns.limit(0)).count() == 0


def test_messages_without_a_conversation_are_one(spark):
    # Made-up turns.
    turns = [(None, 0, "user", "where?"), (None, 1, "assistant", "here"), (1, 0, "user", "when?"), (1, 1, "assistant", "now")]
    found = queries.conversation_digest(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    assert {tuple(r)[:5] for r in found.collect()} == brute.conversation_digest(turns)
    assert {(r.conv_id, r.n_turns) for r in found.collect()} == {(None, 2), (1, 2)}


def test_best_branches_of_a_reply_tree(spark):
    # Made-up tree: 1 -> 2 -> (3, 4 -> 5); 6 replies to a missing message; 7 and 8 reply to each other.
    rows = [(1, None, 0.0), (2, 1, 0.0), (3, 2, 0.9), (4, 2, 0.5), (5, 4, 1.0), (6, 99, 0.1), (7, 8, 1.0), (8, 7, 1.0)]
    messages = spark.createDataFrame([("t", i, up, "user", f"m{i}", s) for i, up, s in rows],
                                     "tree_id string, message_id bigint, reply_to bigint, role string, text string, score double")
    found = chat_format.branches(messages, per_tree=2).groupBy("leaf").agg(F.sort_array(F.collect_list("message_id")).alias("path"))
    assert {r.leaf: r.path for r in found.collect()} == {5: [1, 2, 4, 5], 3: [1, 2, 3]}
    best = chat_format.format_conversations(messages).first()
    assert [best.formatted.index(f"m{i}") for i in (1, 2, 4, 5)] == sorted(best.formatted.index(f"m{i}") for i in (1, 2, 4, 5))


def test_a_repeated_message_hides_no_branch(spark):
    # Made-up tree: message 3 is there twice, as a reply to 1 and to 2; one of them counts.
    rows = [(1, None), (2, 1), (3, 1), (3, 2), (4, None)]
    messages = spark.createDataFrame([("t", i, up, "user", f"m{i}", 0.0) for i, up in rows],
                                     "tree_id string, message_id bigint, reply_to bigint, role string, text string, score double")
    found = chat_format.branches(messages, per_tree=9).groupBy("leaf").agg(F.sort_array(F.collect_list("message_id")).alias("path"))
    paths = {r.leaf: r.path for r in found.collect()}
    assert paths in ({2: [1, 2], 3: [1, 3], 4: [4]}, {3: [1, 2, 3], 4: [4]})


def test_language_of_held_out_texts(spark, sf_dir):
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", F.length("text").alias("size"))
    found = queries.language_predictions(spark, sf_dir).where("held_out").join(truth, "doc_id").where("size > 40").collect()
    assert len(found) > 100 and sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)


def test_texts_without_a_language(spark):
    rows = [(1, "the house and the garden", "en"), (2, "das haus und der garten", "de"), (3, None, "en"), (4, "12 !", None), (5, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    for labelled in (docs, docs.limit(0)):
        model = language_id.train(labelled)
        found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, model).collect()}
        assert found[3] == found[4] == found[5] == ("und", 0.0)
    kept = language_id.drop_unidentified(docs.withColumn("score", F.lit("mine")), language_id.train(docs))
    assert {(r.doc_id, r.score) for r in kept.collect()} == {(1, "mine"), (2, "mine")}


def test_every_language_is_learnt(spark):
    # Made-up languages, each with its own few words; the last ones have fewer texts.
    drawn = np.random.default_rng(3)
    words = [["".join(drawn.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(12)] for _ in range(90)]
    rows = [(100 * k + i, " ".join(drawn.choice(words[k], 30)), f"made-{k}") for k in range(90) for i in range(12 if k < 64 else 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.identify(docs, language_id.train(docs)).collect()
    assert [r for r in found if r.lang_pred != r.lang or r.ambiguous] == []


def test_few_texts_of_a_large_language_are_ranked(spark):
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 7, "rare").otherwise("common").alias("lang"))
    found, each = language_id.training_candidates(docs)
    by_lang = {lang: found.where(F.col("lang") == lang) for lang in ("rare", "common")}
    assert by_lang["rare"].count() == 7 and each <= by_lang["common"].count() < each + 100
    first = docs.where("lang = 'common'").orderBy(F.xxhash64("doc_id")).limit(each)
    assert first.join(found, "doc_id", "left_anti").isEmpty()


def test_codewords_differ_in_many_bits():
    for languages in (2, 4, 5, 20, 64, 200, 1000):
        codes = language_id.codewords(languages)
        apart = (codes[:, None] != codes[None, :]).sum(axis=2) + np.eye(languages, dtype=int) * 10_000
        assert apart.min() >= (1 if languages == 2 else codes.shape[1] // 4)


@pytest.mark.parametrize("budget", [0, 1, 17, 400_000, 1_000_003, 10**9])
def test_lengths_add_up_to_the_budget(budget):
    lengths, counts = np.array([0, 1, 7, 300, 5000, 900_000]), np.array([5, 40, 900, 2000, 300, 2])
    taken = mixing.choose_lengths(lengths, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all()
    assert int(lengths @ taken) == min(budget, int(lengths @ counts))


@pytest.mark.parametrize("copies", [1, 1000])
def test_every_length_gives_the_same_share(copies):
    lengths = np.arange(1, 501)
    counts = np.full(500, copies)
    budget = int(lengths @ counts) * 53 // 100
    taken = mixing.choose_lengths(lengths, counts, budget)
    assert int(lengths @ taken) == budget
    shares = taken.reshape(5, 100).sum(axis=1) / (100 * copies)
    assert abs(shares - 0.53).max() < 0.1


def test_mix_reaches_its_targets(spark):
    sources = {"a": 300, "b": 20, None: 500, "C": 100, "e": 0}
    rows = [(1000 * k + i, name, 1 + i % 23) for k, (name, n) in enumerate(sources.items()) for i in range(n)]
    sized = spark.createDataFrame([*rows, (9, "e", 0)], "doc_id bigint, source string, size bigint")
    out = mixing.mix(sized)
    found = {r.source: r for r in out.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
        F.first("source_size").alias("whole"), F.max("copies").alias("most")).collect()}
    total = sum(size for *_, size in rows)
    assert found["b"].target == 3 * found["b"].whole and found["e"].target == 0
    assert abs(sum(r.target for r in found.values()) - total) < 1e-6
    assert all(abs(r.taken - r.target) <= 1 and r.most <= 3 for r in found.values())
    # By code point C, a, b, e, null weigh 1, 2, 3, 1, 2.
    assert found["a"].target == pytest.approx(2 * found["C"].target) == pytest.approx(found[None].target)
    assert sorted(map(str, out.collect())) == sorted(map(str, mixing.mix(sized.repartition(3)).collect()))
    assert mixing.mix(sized.limit(0)).count() == 0


def test_targets_equal_sharing_again_and_again(spark):
    drawn = np.random.default_rng(2)
    for n in (1, 2, 5, 40):
        sizes = {None if k == 3 else f"s{k}": int(drawn.exponential(10) ** 3) for k in range(n)}
        table = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
        assert {r.source: r.target for r in mixing.source_targets(table).collect()} == pytest.approx(brute.mix_targets(sizes))


# Made-up personal data, and numbers that only look like it.
PERSONAL = [
    None, "", "a.b+c@mail-1.example.org, x@y.z@w.v.u %@a.b", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 and 123456789012345678901234567890", "+1 (555) 010-9999. +12 +1 2 3 4 5 6 7 8 9",
    "é 5500005555555559 " * 3, "9" * 20_000, "x" * 20_000 + "@a.b",
]


def test_strict_personal_data_and_redaction(spark):
    for text in PERSONAL:
        want = [(start, personal_data.KINDS[kind], end) for start, kind, end in brute.strict_spans(text)]
        assert personal_data.strict_spans(text or "") == want
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id bigint, text string")
    out = {r.doc_id: r for r in personal_data.find_personal_data(docs, {}).collect()}
    assert out[0].redacted is None and out[1].redacted == "" and out[6].redacted == "é [card] " * 3


def test_trees_find_what_the_patterns_miss(spark):
    number = lambda k: f"({200 + k % 700}) 555-{1000 + k:04d}"
    rows = [(k, f"call me at +1 {number(k)} today, order {k * 7919 % 10**9:09d}") for k in range(300)]
    models = personal_data.train(spark.createDataFrame(rows, "doc_id bigint, text string"))
    strict, spans = personal_data.spans_finder(models)(f"call me at 1 {number(77)} today, order 123456789")
    assert not strict and [kind for _, kind, _ in spans] == ["phone"]


def test_models_learn_from_every_text_with_personal_data(spark, monkeypatch):
    counts, fit = [], personal_data.BoostedTrees.fit
    calibrate = personal_data.BoostedTrees.calibrate
    monkeypatch.setattr(personal_data.BoostedTrees, "fit", lambda x, y, n: counts.append(n.sum()) or fit(x, y, n))
    monkeypatch.setattr(personal_data.BoostedTrees, "calibrate", lambda self, x, y, n: counts.append(n.sum()) or calibrate(self, x, y, n))
    docs = spark.range(7000).selectExpr("id as doc_id", "concat('write to m', id, '@example.org') as text")  # made up
    assert list(personal_data.train(docs)) == ["email"]
    assert sum(counts) == 3 * 7000  # each address as it stands and in two looser forms


def test_common_national_phone_numbers(spark):
    # Made-up phone numbers among order numbers, dates and amounts, which are not personal.
    text = lambda k: f"Call +1 {200 + k % 700} 555 {1000 + k:04d} about order {k * 7919 % 10**10:010d} of 2024-05-{1 + k % 28:02d}, sum {k * 37 % 10**6}.50 in total"
    models = personal_data.train(spark.createDataFrame([(k, text(k)) for k in range(600)], "doc_id bigint, text string"))
    find = personal_data.spans_finder(models)
    for number in ("555-123-4567", "212 555 0147", "(212) 555-0147", "00 49 30 1234567"):
        whole = f"Please call {number} about order 0123456789 of 2024-05-11, sum 123456.50"
        assert [whole[start:end] for start, _, end in find(whole)[1]] == [number]


class _AcceptAll:
    """A stand-in for a model that takes every span."""

    threshold = 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.ones(len(x))


def test_long_contact_lists_take_time_in_proportion():
    line = "Anna [at] example.org, b@example.org, +1 212 555 0147, 212 555 0147\n"  # made up
    find, seconds = personal_data.spans_finder({"phone": _AcceptAll()}), []
    for lines in (2000, 16_000):
        begun = time.process_time()
        strict, spans = find(line * lines)
        seconds.append(time.process_time() - begun)
        assert len(strict) == 2 * lines and len(spans) >= 3 * lines
    assert seconds[1] < 20 * seconds[0]


def test_longest_url_rule_wins_and_the_model_judges_the_rest(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("example.com", "/en/", "block"), url_filter.Rule("www.example.com", "/en/", "allow")]
    urls = {
        "http://A.Example.COM/en/1?x": "block", "https://www.example.com/en/": "allow", "x://notexample.com/en/": "allow",
        "http://example.com": "allow", None: "allow", "no scheme": "allow", "http://casino-win.org/" + "a" * 20_000: "block", "http://garden.org/a": "allow",
    }
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(urls)], "page_id bigint, url string")
    labelled = [(f"http://{h}{k}.net/", v) for k in range(9) for h, v in (("casino-", "block"), ("garden", "allow"), ("books", "allow"))]
    found = queries.url_verdicts(pages, rules, spark.createDataFrame(labelled, "url string, verdict string")).collect()
    rule = {r.page_id: r.rule for r in found}
    assert [rule[k] for k in range(4)] == ["example.com/en/", "www.example.com/en/", "com/", None]
    assert {r.page_id: r.verdict for r in found} == dict(enumerate(urls.values()))


def test_listed_and_joined_rules_equal_trying_each(spark):
    # Made-up rules and URLs from few parts, so that several rules fit most URLs.
    drawn = np.random.default_rng(11)
    pick = lambda *parts: str(drawn.choice(parts))
    host = lambda: ".".join(pick("a", "b", "cc") for _ in range(drawn.integers(1, 5)))
    path = lambda: pick("", "/", "/x", "/x/") + pick("", "y", "é/", "yy/z")
    rules = list({(host(), path(), pick("allow", "block")) for _ in range(60)})
    urls = [None, "", "none", "x://", "x://?q", "s://A.b", "s://b.", *(f"s://{host()}{path()}{pick('', '?q=/x', '#f')}" for _ in range(400))]
    pages = spark.createDataFrame([(k, u, "mine", "mine") for k, u in enumerate(urls)], "page_id bigint, url string, rule string, length string")
    want = {k: brute.url_rule(u, rules) for k, u in enumerate(urls)}
    assert 50 < sum(w is not None for w in want.values()) < len(urls)
    table = spark.createDataFrame([*rules, (None, "/", "block"), ("a", None, "block")], "host string, path string, verdict string")
    for given in ([url_filter.Rule(*r) for r in rules], table):
        found = url_filter.with_rule(pages, given).collect()
        assert len(found) == len(urls) and {r.length for r in found} == {"mine"}
        assert {r.page_id: r.rule and (r.rule, r.rule_verdict) for r in found} == want
    assert url_filter.with_rule(pages, table.limit(0)).where("rule is null").count() == len(urls)
    assert url_filter.with_rule(pages.limit(0), table).count() == 0


def test_quality_measures_and_rules(spark):
    texts = [None, "", "  ", "a b c a b c", "a b c d " * 40, "x\nx\n\n x\n" * 9, "# $ & |<>", "w" * 9000, " ".join(f"word{k}" for k in range(5000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = quality_rules.with_quality(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[n] for n in names) for r in rows} == {k: brute.quality_measures(t) for k, t in enumerate(texts)}
    assert [r.doc_id for r in rows if r.broken_rule is None] == [8]
    assert [r.doc_id for r in quality_rules.drop_low_quality(docs).collect()] == [8]


def test_rules_that_reject_most_per_second_go_first(spark):
    costs = {"slow": (4.0, 40), "quick": (0.1, 10), "never": (0.1, 0), "never, slow": (2.0, 0), "free": (0.0, 1)}
    assert quality_rules.order_by_gain(costs) == ["free", "quick", "slow", "never", "never, slow"]
    docs = spark.createDataFrame([(k, f"word{k} " * (k % 80)) for k in range(300)], "doc_id bigint, text string")
    measured = quality_rules.rule_costs(docs, quality_rules.RULES, quality_rules.ALWAYS)
    assert all(seconds >= 0 and 0 <= rejected <= 100 for seconds, rejected in measured.values()) and measured["few words"][1] > 20


@pytest.mark.parametrize("turned", [False, True])
def test_verdicts_do_not_depend_on_the_order_of_rules(spark, monkeypatch, turned):
    order = list(quality_rules.RULES)[:: -1 if turned else 1]
    asked = []
    monkeypatch.setattr(quality_rules, "rule_order", lambda *args: asked.append(args) or order)
    prose = " ".join(f"word{k}" for k in range(60))
    texts = [None, "", prose, "- a" + prose, "12 " * 200 + prose, "...\n".join([prose, prose[::-1], prose[1:], prose[2:]]), "\n".join(f"* {w} item" for w in prose.split())]
    docs = spark.createDataFrame([(k, text, "mine") for k, text in enumerate(texts)], "doc_id bigint, text string, kept string")
    assert {r.doc_id: r.kept for r in quality_rules.with_verdict(docs).collect()} == {0: False, 1: False, 2: True, 3: True, 4: False, 5: False, 6: False}
    assert asked and quality_rules.with_verdict(docs.limit(0)).count() == 0
