"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit, over
counts of hashed three-byte sequences, predicts that bit from a text; the
language whose codeword disagrees least wins, each disagreement weighted by
how sure and how reliable its classifier is.  A few wrong bits don't change
the winner, as codewords differ in many.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.texts import stored, text_function, with_fields

UNKNOWN = "und"
#: Slots that n-grams are hashed to.
SLOTS = 4096
#: Texts that training reads, shared evenly by all languages, and how many each language gets at least.
TRAINING_TEXTS = 4000
LEAST_TEXTS = 10
#: Least probability of the winner for a prediction that isn't ambiguous.
CERTAIN = 0.5
_STEPS = 200
_BYTES_AT_ONCE = 1 << 20

#: ASCII letters in lower case; digits, punctuation and blanks all count as blanks.
_LETTERS = bytes(b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def grams(text: bytes) -> np.ndarray:
    """Counts of the text's three-byte sequences by slot, damped and scaled to length 1."""
    counts = np.zeros(SLOTS)
    text = b" " + text.translate(_LETTERS) + b" "
    for at in range(0, len(text) - 2, _BYTES_AT_ONCE):
        x = np.frombuffer(text[at : at + _BYTES_AT_ONCE + 2], np.uint8).astype(np.uint32)
        mixed = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(20), minlength=SLOTS)
    damped = np.sqrt(counts)
    return (damped / np.linalg.norm(damped)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language; rows differ in about half their bits.

    Up to five languages get every way to part them in two, more get columns
    drawn with a fixed seed.
    """
    if languages <= 5:
        rest = range(1, languages)
        ones = [c for size in range(1, languages) for c in combinations(rest, size)]
        return np.array([[1 if k in c else -1 for c in ones] for k in range(languages)]).reshape(languages, -1)
    drawn = np.random.default_rng(7).integers(0, 2, (languages, 15 * languages.bit_length()))
    columns = np.unique(2 * drawn - 1, axis=1)
    return columns[:, np.abs(columns.sum(axis=0)) < languages]


@dataclass
class LanguageModel:
    """Classifier weights by slot and bit, the bits' reliability, and the languages' codewords."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        """Language, its probability among the known ones, and whether that is too low to rely on."""
        if text is None or not self.languages or not any(map(str.isalpha, text.decode())):
            return UNKNOWN, 0.0, True
        margins = self.codes * (grams(text) @ self.weights + self.bias)
        loss = np.logaddexp(0, -margins) @ self.trust
        likely = np.exp(loss.min() - loss)
        score = float(likely.max() / likely.sum())
        return self.languages[int(loss.argmin())], score, score < CERTAIN


def fit(features: np.ndarray, names: list[str]) -> LanguageModel:
    """Logistic regression per codeword bit, by accelerated gradient steps; languages weigh alike."""
    languages = sorted(set(names))
    codes = codewords(len(languages)).astype(np.float32)
    which = np.searchsorted(languages, names)
    target, share = codes[which], (1 / np.bincount(which)[which] / len(languages)).astype(np.float32)
    weights = np.zeros((SLOTS, codes.shape[1]), np.float32)
    bias, ahead, ahead_bias = np.zeros(codes.shape[1], np.float32), weights, np.zeros(codes.shape[1], np.float32)
    for step in range(_STEPS):
        pull = target / (1 + np.exp(target * (features @ ahead + ahead_bias))) * share[:, None]
        new, new_bias = ahead + 2 * (features.T @ pull), ahead_bias + 2 * pull.sum(axis=0)
        ahead, ahead_bias = (a + step / (step + 3) * (a - b) for a, b in ((new, weights), (new_bias, bias)))
        weights, bias = new, new_bias
    right = (target * (features @ weights + bias) > 0).astype(np.float32).T @ share
    return LanguageModel(languages, codes, weights, bias, np.clip(2 * right - 1, 0.01, 1))


def training_candidates(named: DataFrame) -> tuple[DataFrame, int]:
    """A few more ``(doc_id, lang, order)`` than training reads, and how many it reads of each lang.

    They are the first of each lang in ``order``, a hash of doc_id.  Counts by
    ranges of the hash tell where to stop, so that no task ranks a whole
    language.
    """
    order = F.xxhash64("doc_id")
    hashed = named.select("doc_id", "lang", order.alias("order"), F.shiftright(order, 48).alias("range"))
    ranges = stored(hashed.groupBy("lang", "range").agg(F.count(F.lit(1)).alias("n")), "hash-ranges")
    each = max(LEAST_TEXTS, TRAINING_TEXTS // max(1, ranges.select("lang").distinct().count()))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("range")) - F.col("n")
    last = ranges.withColumn("before", before).where(F.col("before") < each).groupBy("lang").agg(F.max("range").alias("last"))
    return hashed.join(F.broadcast(last), "lang").where("range <= last").select("doc_id", "lang", "order"), each


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` ``(doc_id, text, lang)``.

    Learns every lang that occurs, from as many texts of each, chosen by a hash
    of doc_id and read whole: about ``TRAINING_TEXTS`` in all, but up to
    ``LEAST_TEXTS`` of each however many languages there are.  Rows with a null
    lang or no letter in the text are left out.  With no rows left, the model
    knows no language and predicts ``und`` only.
    """
    named = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    candidates, each = training_candidates(named)
    order = Window.partitionBy("lang").orderBy("order", "doc_id")
    ranked = candidates.select("doc_id", "lang", F.row_number().over(order).alias("n"))
    chosen = ranked.where(F.col("n") <= each).select("doc_id", "lang")
    sample = named.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
    counted = text_function("grams binary", lambda: lambda text: (grams(text).tobytes(),))
    rows = sample.select("lang", counted("text")["grams"].alias("grams")).toArrow()
    if not rows.num_rows:
        nothing = np.zeros((0, 0), np.float32)
        return LanguageModel([], nothing, nothing, nothing, nothing)
    features = np.frombuffer(b"".join(rows["grams"].to_pylist()), np.float32).reshape(-1, SLOTS)
    return fit(features, rows["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from the whole text alone.

    Null texts and those without a letter are ``und`` with score 0, and count
    as ambiguous.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))
    predict = text_function(
        "lang_pred string, score double, ambiguous boolean", lambda: LanguageModel(**sent.value).predict
    )
    return with_fields(docs, predict("text"), ["lang_pred", "score", "ambiguous"])


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without those whose language is unknown or ambiguous."""
    found = identify(docs.select("text", F.struct("*").alias("_row")), model)
    return found.where("not ambiguous").select("_row.*")
