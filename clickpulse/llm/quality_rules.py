"""Quality rules as a short-circuit cascade.

A text is rejected by the first rule that it breaks, and later rules, with the
measures that only they need, aren't worked out for it.  The order matters for
speed only: each rule's cost and share of rejected texts are measured on a
sample, and the rules that reject most per second go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
#: Texts that rules are timed on, the most characters of one, and how often each is judged in a long run.
SAMPLE_TEXTS, SAMPLE_CHARS, SAMPLE_COPIES = 100, 10_000, 8
#: Measures that are worked out for every text.
ALWAYS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Measure = Callable[[str], Column]

#: What each rule rejects.  A rule gets a function from a measure's name to its column.
RULES: dict[str, Callable[[Measure], Column]] = {
    "few words": lambda m: m("n_words") < 50,
    "repeated words": lambda m: 100 * m("n_repeat_words") > 50 * m("n_words"),
    "repeated lines": lambda m: 10 * m("n_dup_lines") > 3 * m("n_lines"),
    "symbols": lambda m: 10 * m("n_symbols") > m("n_words"),
    "word length": lambda m: ~m("word_chars").between(3 * m("n_words"), 12 * m("n_words")),
    "words without letters": lambda m: 2 * m("n_letter_words") < m("n_words"),
    "cut lines": lambda m: (m("n_cut_lines") > 2) & (10 * m("n_cut_lines") > 3 * m("n_lines")),
    "listed lines": lambda m: (m("n_listed_lines") > 2) & (10 * m("n_listed_lines") > 9 * m("n_lines")),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeats(words: Column) -> Column:
    """Number of words in windows of three words that occur at least twice."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashes = F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(found: Column) -> Column:
        pairs = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(ordered: Column) -> Column:
            near = lambda p, i: F.coalesce(F.get(ordered, i)["h"] == p["h"], F.lit(False))
            twice = F.filter(ordered, lambda p, i: near(p, i - 1) | near(p, i + 1))
            return F.flatten(F.transform(twice, lambda p: F.array(p["i"], p["i"] + 1, p["i"] + 2)))

        return F.size(F.array_distinct(_let(pairs, again)))

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def measures(text: str = "text") -> dict[str, Column]:
    """What the rules look at, as columns over a text column; null counts as empty.

    ``n_words`` runs of non-blanks with ``word_chars`` characters; ``n_lines``
    lines with a word, of which ``n_dup_lines`` equal an earlier one;
    ``n_symbols`` of ``#*$%&|<>``; ``n_repeat_words`` words in three-word
    windows that the text has twice or more; ``n_letter_words`` words with a
    letter; ``n_cut_lines`` and ``n_listed_lines`` lines that end in an
    ellipsis and that begin with a bullet.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    inner = F.trim(whole, F.lit(BLANKS))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    made = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")),
        "n_repeat_words": _let(words, _repeats),
        "n_letter_words": F.size(F.filter(words, lambda word: word.rlike(r"\p{L}"))),
        "n_cut_lines": F.size(F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)[\x20\x09-\x0D]*\z"))),
        "n_listed_lines": F.size(F.filter(lines, lambda line: line.rlike(r"\A[\x20\x09-\x0D]*[-*•‣]\s"))),
    }
    return {name: column.cast("long") for name, column in made.items()}


def rule_costs(docs: DataFrame, rules: dict[str, Callable[[Measure], Column]], given: tuple[str, ...] = ()) -> dict[str, tuple[float, int]]:
    """Seconds and rejected texts of each rule on a sample of at most ``SAMPLE_TEXTS`` texts of bounded length.

    Measures in ``given`` are known already and cost nothing.  A rule's cost is
    the difference between a long and a short run over the same texts, so that
    starting a job doesn't count.
    """
    spark, known = docs.sparkSession, measures()
    first = docs.select("text").where(F.length("text") <= SAMPLE_CHARS).limit(SAMPLE_TEXTS)
    sample = spark.createDataFrame(first.collect(), "text string").withColumns({name: known[name] for name in given}).persist()
    m = lambda name: F.col(name) if name in given else known[name]

    def run(rule: Callable[[Measure], Column], copies: int) -> tuple[float, int]:
        rows = sample.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
        begun = time.perf_counter()
        rejected = rows.agg(F.count_if(rule(m))).first()[0]
        return time.perf_counter() - begun, rejected // copies

    try:
        found = {}
        for name, rule in rules.items():
            run(rule, 1)  # compiles the rule
            short, rejected = run(rule, 1)
            found[name] = max(run(rule, 1 + SAMPLE_COPIES)[0] - short, 0.0), rejected
        return found
    finally:
        sample.unpersist()


def order_by_gain(costs: dict[str, tuple[float, int]]) -> list[str]:
    """The rules that reject most texts per second first; those that reject none last, cheap ones first.

    ``costs`` gives each rule's seconds and rejected texts.
    """
    gain = {name: (rejected / (seconds + 1e-3), -seconds) for name, (seconds, rejected) in costs.items()}
    return sorted(costs, key=gain.get, reverse=True)


def rule_order(
    docs: DataFrame, rules: dict[str, Callable[[Measure], Column]] = RULES, given: tuple[str, ...] = ()
) -> list[str]:
    """The names of ``rules`` in the order that rejects most texts per second on a sample.

    A poor sample makes the cascade slower and changes no verdict.
    """
    return order_by_gain(rule_costs(docs, rules, given))


def first_broken(order: list[str], measure: Measure, rules: dict[str, Callable[[Measure], Column]] = RULES) -> Column:
    """The first rule of ``order`` that a text breaks; null if none."""
    return F.coalesce(*(F.when(rules[name](measure), name) for name in order))


def drop_low_quality(docs: DataFrame, rules: dict[str, Callable[[Measure], Column]] = RULES) -> DataFrame:
    """``docs`` without the texts that break a rule; null and empty texts have too few words."""
    return docs.where(first_broken(rule_order(docs, rules), measures().__getitem__, rules).isNull())


def with_verdict(docs: DataFrame, rules: dict[str, Callable[[Measure], Column]] = RULES) -> DataFrame:
    """``docs`` with the measures in ``ALWAYS`` and ``kept``: whether a text breaks none of ``rules``.

    The measured cascade decides; what else a rule needs is worked out only for
    texts that no rule before it has rejected.  Columns of the same names are
    replaced.  Null and empty texts have too few words.
    """
    order, known = rule_order(docs, rules, ALWAYS), measures()
    measured = docs.withColumns({name: known[name] for name in ALWAYS})
    broken = first_broken(order, lambda name: F.col(name) if name in ALWAYS else known[name], rules)
    return measured.withColumn("kept", broken.isNull())


def with_quality(docs: DataFrame, rules: dict[str, Callable[[Measure], Column]] = RULES) -> DataFrame:
    """``docs`` with all measures and ``broken_rule``, the first of ``rules`` that is broken (null: none).

    All measures are worked out anyway, so the rules keep their given order.
    Columns of the same names are replaced.
    """
    measured = docs.withColumns(measures())
    return measured.withColumn("broken_rule", first_broken(list(rules), F.col, rules))
