"""The operators over whole tables of a data folder.

Each query takes ``(spark, data_dir)`` and returns one row per document, page
or conversation.  Where an operator makes texts or files, the query returns
digests of them that two runs, or two implementations, can compare.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import (
    chat_format,
    decontaminate,
    language_id,
    line_dedup,
    mixing,
    packing,
    personal_data,
    prefix_trie,
    quality_rules,
    simhash_dedup,
    token_files,
    url_filter,
)
from clickpulse.llm.texts import stored
from clickpulse.session import work_dir
from clickpulse.sources.tables import read_table


#: Ids that a digest takes in at a time.
_IDS_AT_ONCE = 2048


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names, by default the word-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that 10 or more documents share."""
    out = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark items, and whether that contaminates it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = decontaminate.match_items(docs, read_table(spark, data_dir, "benchmark"))
    items = F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256)
    return out.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        items.alias("items_sha256"),
        "contaminated",
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in freshly written token-id files."""
    return written_tokens(read_table(spark, data_dir, "documents"))


def written_tokens(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token-id files in a new folder and list the documents read back from them."""
    spark = docs.sparkSession
    path = work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_path())
    size = (F.length("tokens") / 4).cast("long").alias("n_tokens")
    return token_files.read_token_files(spark, path).select("doc_id", "start", size, F.crc32("tokens").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest doc_id among its near copies."""
    groups = simhash_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", simhash_dedup.hex_fingerprint().alias("fingerprint"), "component_id")


def sha256_hex(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """``conversations`` as training texts, and what reads back from them, as lengths and digests."""
    out = chat_format.format_conversations(chat_format.thread_messages(conversations))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    out = out.withColumn("turns", chat_format.read_turns(F.col("formatted"))).withColumn(
        "trained", F.array_join(chat_format.read_trained_text(F.col("formatted"), F.col("loss_spans")), "")
    )
    return out.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        sha256_hex(F.array_join(turns, "")).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        sha256_hex(F.col("trained")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: every fifth by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, by a model trained on the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out()))
    out = language_id.identify(docs.drop("lang"), model)
    return out.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 1, 2, 3 takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    out = mixing.mix(stored(mixing.with_sizes(docs).drop("text"), "sizes"))
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of the strict matches, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = personal_data.find_personal_data(docs, personal_data.train(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return out.select(
        "doc_id",
        *(count(kind) for kind in personal_data.KINDS),
        sha256_hex(listed("strict_spans")).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def url_verdicts(pages: DataFrame, rules: list[url_filter.Rule] | DataFrame, labelled: DataFrame) -> DataFrame:
    """Whether each of ``pages`` is allowed: by the longest of ``rules``, or by a model trained on ``labelled`` URLs."""
    host, path = url_filter.host_and_path()
    model = url_filter.train(labelled.select(host.alias("host"), path.alias("path"), "verdict"))
    return url_filter.judge(pages, rules, model).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures, and whether it breaks no rule."""
    out = quality_rules.with_verdict(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [quality_rules.RULES[name](F.col) for name in ("few words", "repeated words")]
    return out.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (base[0] | base[1]).alias("base_failed"),
        "kept",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    out = packing.pack_texts(docs, tokenizer_path("byte_bpe_50k.json"))
    return out.withColumn("tokens", F.crc32("tokens")).withColumnRenamed("tokens", "ids_crc32")


def listed_ids_sha256(rows: DataFrame, key: str, item: str) -> DataFrame:
    """``(key, sha256)`` for each ``key``: the digest of its ``item`` numbers, ascending and comma-joined.

    Keys may have any number of items: sorted runs of them are joined to texts
    where they lie, and only these texts pass through one digest, in order.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _IDS_AT_ONCE):
                found: dict[bytes, list[int]] = {}
                for name, number in zip(*(c.to_pylist() for c in batch.slice(at, _IDS_AT_ONCE).columns)):
                    found.setdefault(name, []).append(number)
                texts = [(name, numbers[0], ",".join(map(str, numbers))) for name, numbers in found.items()]
                yield pa.RecordBatch.from_pylist([dict(zip(joined.names, text)) for text in texts], joined)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, sha = None, None
        for batch in batches:
            done = []
            for found, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                if sha and found == name:
                    sha.update(b"," + text.encode())
                    continue
                if sha:
                    done.append({"key": name, "sha256": sha.hexdigest()})
                name, sha = found, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_pylist(done, digested)
        if sha:
            yield pa.RecordBatch.from_pylist([{"key": name, "sha256": sha.hexdigest()}], digested)

    joined = pa.schema({"key": pa.binary(), "first": pa.int64(), "text": pa.string()})
    digested = pa.schema({"key": pa.binary(), "sha256": pa.string()})
    runs = rows.select(F.col(key).alias("key"), F.col(item).alias("item"))
    runs = runs.repartitionByRange("key", "item").sortWithinPartitions("key", "item")
    texts = runs.mapInArrow(join, "key binary, first bigint, text string")
    made = texts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, sha256 string")
    return made.withColumnRenamed("key", key)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each node of the prefix tree of conversations, with a digest of the conversations that end there."""
    nodes, ends = prefix_trie.prefix_tree(turns, conversations)
    digests = listed_ids_sha256(ends, "node", "conv_id")
    return nodes.join(digests, "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("sha256", sha256_hex(F.lit(""))).alias("ends_sha256"),
    )
