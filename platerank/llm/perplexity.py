"""Quality filtering by perplexity under a Kneser-Ney trigram model of trusted text.

The model counts every n-gram in the trusted text and scales by adding shards. It is never collected
on one machine: document trigrams are shuffled to the shards as serialized packets, and only
per-document sums are returned. Text is split on whitespace and lowercased. Only the most frequent
words and their unigram probabilities are broadcast. All other words are identified by hash, and
their unigram counts are stored in the shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from platerank.llm import kneser_ney as kn
from platerank.llm.batches import Batches, lengths_to_offsets, iter_rows, slice_batches
from platerank.llm.tables import TEXT_SQL, join_materialized, read_corpus, materialize

KEEP_QUANTILE = 0.9
# The next four settings only affect how the work is partitioned. Each wave scores a subset of the
# documents and then releases its shuffle files. The sample identifies hot shards, whose requests
# are split across several tasks (lanes), each holding a replica of the shard.
TOKENS_PER_SHARD = 1_000_000
REQUESTS_PER_LANE = 4_000_000
NUM_WAVES = 4
_LOAD_SAMPLE_FRACTION = 0.02

# Log probabilities are summed as fixed-point integers so scores do not depend on summation order.
_UNITS_PER_NAT = 1 << 24
_BINS_PER_NAT = 1000
_PACKETS_PER_REPLY = 500
# Count packets are tagged with their n-gram order; scoring requests use this sentinel instead.
_REQUEST_KIND = 0
_DOC_HASH_SQL = "xxhash64(doc_id, text) AS doc"
_PACKET_SCHEMA = "shard bigint, packet binary"
_COUNTS_SCHEMA = (
    "shard bigint, spread bigint, packet binary, counts_of_counts array<bigint>"
)


class LanguageModel(NamedTuple):
    """Three materialized count tables, their discounts, and the bounded-size lexicon and unigrams.

    Tasks must access the lexicon through the ``shared_lexicon`` broadcast. Each closure capturing
    the lexicon directly would write another copy to every executor's disk, in every wave.
    """

    shared_lexicon: Broadcast[kn.Lexicon]
    unigrams: kn.Unigrams
    hashed_unigrams: DataFrame
    bigrams: DataFrame
    bigram_discounts: tuple[float, ...]
    trigrams: DataFrame
    trigram_discounts: tuple[float, ...]

    @property
    def lexicon(self) -> kn.Lexicon:
        """The value of the lexicon broadcast, for use on the driver."""
        return self.shared_lexicon.value


def _map_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields a small number of large rows."""
    column_names = [column.split()[0] for column in schema.split(",")]

    def to_record_batches(batches: Batches) -> Batches:
        results = iter(func(batches))
        while chunk := list(islice(results, 16)):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)], column_names
            )

    return df.mapInArrow(to_record_batches, schema)


def _fit_lexicon(texts: DataFrame, tokens_per_shard: int) -> kn.Lexicon:
    def count_words(batches: Batches) -> Batches:
        def count_batch(batch: pa.RecordBatch) -> kn.Entries:
            hashes, offsets = kn.hash_word_ids(batch["text"])
            start_tokens = np.full(np.count_nonzero(np.diff(offsets)), kn.START)
            return np.unique(np.concatenate([start_tokens, hashes]), return_counts=True)

        yield pa.record_batch(
            list(kn.sum_by_key(map(count_batch, slice_batches(batches)))), ["word", "n"]
        )

    counts = texts.mapInArrow(count_words, "word bigint, n bigint")
    counts = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")))
    total_exprs = "nvl(sum(n), 1)", f"nvl(sum(if(word = {kn.START}, n, 0)), 0)"
    num_tokens, num_starts = counts.selectExpr(*total_exprs).first()

    # Filter on the vocabulary's cutoff frequency first, so the top-k does not sort the rare words.
    histogram = (
        counts.groupBy("n").count().orderBy(desc("n")).limit(kn.NAMED_WORDS).toArrow()
    )
    cutoffs = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > kn.NAMED_WORDS
    ]
    candidates = counts.filter(f"word < 0 AND n >= {cutoffs.max(initial=0)}")
    vocabulary = candidates.orderBy(desc("n"), "word").limit(kn.NAMED_WORDS).toArrow()
    frequencies = vocabulary["n"].to_numpy() / num_tokens
    num_shards = math.ceil(num_tokens / tokens_per_shard)
    return kn.Lexicon(
        vocabulary["word"].to_numpy(), frequencies, num_starts / num_tokens, num_shards
    )


def _sum_shards(
    packets: DataFrame,
    order: int,
    num_shards: int,
    get_spread: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Sum n-gram counts per shard. Each output packet applies to ``spread`` consecutive shards."""

    def merge_counts(batches: Batches) -> Iterator[tuple]:
        for shard, rows in groupby(
            iter_rows(slice_batches(batches, "packet")), lambda row: row[0]
        ):
            ngrams, counts = _sum_packets((packet for _, packet in rows), order)
            for spread, *partition in kn.partition_ngrams(
                ngrams, counts, get_spread(ngrams[0])
            ):
                yield shard, spread, kn.pack_partition(*partition), kn.counts_of_counts(
                    partition[-1]
                )

    return materialize(
        _map_rows(
            packets.repartitionById(num_shards, expr("int(shard)")),
            merge_counts,
            _COUNTS_SCHEMA,
        )
    )


def _sum_packets(packets: Iterable[bytes], order: int) -> kn.NgramCounts:
    return kn.sum_by_ngram(
        (kn.unpack_ngrams(packet, order) for packet in packets), order
    )


def _fit_unigrams(bigrams: DataFrame) -> kn.Unigrams:
    def count_unigrams(batches: Batches) -> Batches:
        packets = iter_rows(slice_batches(batches, "packet"))
        last_words = (kn.unpack_ngrams(packet, 2)[0][1] for (packet,) in packets)
        totals = kn.sum_by_key(np.unique(ids, return_counts=True) for ids in last_words)
        yield pa.record_batch(list(totals), ["id", "n"])

    counts = bigrams.select("packet").mapInArrow(count_unigrams, "id bigint, n bigint")
    counts = materialize(counts.groupBy("id").agg(F.sum("n").alias("n")))
    bin_exprs = (f"count_if(least(n, 5) = {n})" for n in range(1, 6))
    *histogram, total = counts.selectExpr(*bin_exprs, "nvl(sum(n), 0)").first()
    vocabulary_counts = tuple(
        column.to_numpy() for column in counts.filter("id >= 0").toArrow().columns
    )
    return kn.Unigrams(vocabulary_counts, histogram, total)


def _sum_bigrams(packets: DataFrame, lexicon: Broadcast[kn.Lexicon]) -> DataFrame:
    """Sum bigram packets. Each bigram applies to every shard that its first word is spread over."""
    return _sum_shards(
        packets, 2, lexicon.value.shards, lambda words: lexicon.value.spread(words)
    )


def _distribute_hashed_unigrams(
    bigrams: DataFrame, lexicon: Broadcast[kn.Lexicon]
) -> DataFrame:
    """Build each shard's ``ShardUnigrams`` entries. A word is counted in the shard that owns it."""

    def partition_by_last_word(batches: Batches) -> Iterator[tuple]:
        for (packet,) in iter_rows(slice_batches(batches, "packet")):
            ngrams, _ = kn.unpack_ngrams(packet, 2)
            ngrams = ngrams[:, ngrams[1] < 0]
            yield from kn.pack_ngrams(
                ngrams, np.ones_like(ngrams[1]), lexicon.value.shard(ngrams[1])
            )

    def emit_unigram_counts(batches: Batches) -> Iterator[tuple]:
        for _, rows in groupby(
            iter_rows(slice_batches(batches, "packet")), lambda row: row[0]
        ):
            ngrams, _ = _sum_packets((packet for _, packet in rows), 2)
            words, inverse, counts = np.unique(
                ngrams[1], return_inverse=True, return_counts=True
            )
            ngrams = np.hstack([ngrams, [words, np.full_like(words, kn.START)]])
            shards = lexicon.value.shard(ngrams[0])
            yield from kn.pack_ngrams(ngrams, np.r_[counts[inverse], counts], shards)

    by_last_word = _map_rows(
        bigrams.select("packet"), partition_by_last_word, _PACKET_SCHEMA
    )
    by_last_word = by_last_word.repartitionById(
        lexicon.value.shards, expr("int(shard)")
    )
    return _sum_bigrams(
        _map_rows(by_last_word, emit_unigram_counts, _PACKET_SCHEMA), lexicon
    )


def _compute_discounts(counts: DataFrame) -> tuple[float, ...]:
    totals = (F.sum(counts.counts_of_counts[i]) for i in range(4))
    return kn.estimate_discounts(counts.agg(*totals).first())


def train_model(
    trusted_docs: DataFrame, tokens_per_shard: int = TOKENS_PER_SHARD
) -> LanguageModel:
    """Fit the model on all of ``trusted_docs``. Input with no words yields a uniform model."""
    texts = trusted_docs.selectExpr(f"{TEXT_SQL} AS text")
    lexicon = trusted_docs.sparkSession.sparkContext.broadcast(
        _fit_lexicon(texts, tokens_per_shard)
    )

    def count_trigrams(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            ngrams, counts = kn.count_ngrams(lexicon.value.trigrams(batch["text"])[0])
            yield from kn.pack_ngrams(ngrams, counts, lexicon.value.shard_of(ngrams))

    # Lower orders use continuation counts (distinct preceding words), not occurrence counts.
    def count_bigrams(batches: Batches) -> Iterator[tuple]:
        for (packet,) in iter_rows(slice_batches(batches, "packet")):
            distinct_trigrams, _ = kn.unpack_ngrams(packet, 3)
            ngrams, counts = kn.count_ngrams(kn.drop_first_word(distinct_trigrams))
            yield from kn.pack_ngrams(ngrams, counts, lexicon.value.shard(ngrams[0]))

    num_shards = lexicon.value.shards
    trigrams = _sum_shards(
        _map_rows(texts, count_trigrams, _PACKET_SCHEMA), 3, num_shards, np.ones_like
    )
    bigrams = _sum_bigrams(
        _map_rows(trigrams.select("packet"), count_bigrams, _PACKET_SCHEMA), lexicon
    )
    all_in_vocabulary = len(lexicon.value.words) < kn.NAMED_WORDS
    return LanguageModel(
        lexicon,
        _fit_unigrams(bigrams),
        (
            bigrams.limit(0)
            if all_in_vocabulary
            else _distribute_hashed_unigrams(bigrams, lexicon)
        ),
        bigrams,
        _compute_discounts(bigrams),
        trigrams,
        _compute_discounts(trigrams),
    )


def _plan_shard_replicas(
    texts: DataFrame, lexicon: Broadcast[kn.Lexicon], waves: int
) -> np.ndarray:
    """Return the number of replicas (one task each) that each shard needs for its request load."""

    def count_requests(batches: Batches) -> Batches:
        ngrams = (
            lexicon.value.trigrams(batch["text"])[0] for batch in slice_batches(batches)
        )
        requested_shards = map(lexicon.value.shard_of, ngrams)
        totals = kn.sum_by_key(
            np.unique(shards, return_counts=True) for shards in requested_shards
        )
        yield pa.record_batch(list(totals), ["shard", "n"])

    sample = texts.sample(_LOAD_SAMPLE_FRACTION, seed=0)
    shard_load = (
        sample.mapInArrow(count_requests, "shard bigint, n bigint")
        .groupBy("shard")
        .sum("n")
    )
    shards, request_counts = (
        column.to_numpy() for column in shard_load.toArrow().columns
    )
    requests_per_wave = (
        np.bincount(shards, request_counts, lexicon.value.shards)
        / _LOAD_SAMPLE_FRACTION
        / waves
    )
    return np.maximum(np.ceil(requests_per_wave / REQUESTS_PER_LANE), 1).astype(
        np.int64
    )


def _score_requests(
    batches: Batches, unigrams: kn.Unigrams, discounts: dict
) -> Iterator[np.ndarray]:
    """Yield ``(doc, tokens, cost)`` rows per request in one lane. Count packets must come first."""

    def load_counts(
        order: int, packets: Iterable[bytes]
    ) -> kn.ShardUnigrams | kn.NgramOrderCounts:
        if order == 1:
            return kn.ShardUnigrams(unigrams, _sum_packets(packets, 2))
        return kn.NgramOrderCounts(_sum_packets(packets, order), discounts[order])

    counts_by_order = {order: load_counts(order, []) for order in (1, 2, 3)}
    for order, rows in groupby(
        iter_rows(slice_batches(batches, "packet")), lambda row: row[1]
    ):
        if order != _REQUEST_KIND:
            counts_by_order[order] = load_counts(
                order, (packet for _, _, packet, _ in rows)
            )
            continue
        for _, _, packet, doc_hashes in rows:
            ngrams, doc_indices = kn.unpack_ngrams(packet, 3)
            middle, _, last = ngrams
            unigram_prob = counts_by_order[1].probability(last)
            prob = counts_by_order[2].probability(
                kn.drop_first_word(ngrams), unigram_prob
            )
            prob = counts_by_order[3].probability(ngrams, prob)
            # A shard only lacks a hashed word's unigram after an unseen bigram, where it is just a
            # multiplicative factor. That factor is therefore always deferred to the next trigram,
            # which is scored in the word's own shard.
            prob[last < 0] /= unigram_prob[last < 0]
            prob[middle < 0] *= counts_by_order[1].probability(middle[middle < 0])
            cost = np.rint(-np.log(prob) * _UNITS_PER_NAT)
            sums = [
                np.bincount(doc_indices),
                np.bincount(doc_indices, cost).astype(np.int64),
            ]
            yield np.stack([np.frombuffer(doc_hashes, np.int64), *sums], axis=1)


def _aggregate_replies(batches: Batches) -> Batches:
    """Compute each document's perplexity from its per-shard token counts and cost sums."""
    replies = (
        np.frombuffer(sums, np.int64).reshape(3, -1) for _, sums in iter_rows(batches)
    )
    doc_hashes, totals = kn.sum_by_key((reply[0], reply[1:].T) for reply in replies)
    if len(doc_hashes):
        cross_entropy = totals[:, 1] / totals[:, 0] / _UNITS_PER_NAT
        yield pa.record_batch({"doc": doc_hashes, "perplexity": np.exp(cross_entropy)})


def score_documents(
    documents: DataFrame, model: LanguageModel, waves: int = NUM_WAVES
) -> DataFrame:
    """Return ``(doc_id, lang, perplexity)`` per row, scoring every word and the end-of-text token.

    Perplexity is null for null texts and texts without words. Duplicate rows get the same
    score. Null ids are allowed and extra columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.selectExpr(_DOC_HASH_SQL, f"{TEXT_SQL} AS text")
    lexicon = model.shared_lexicon
    discounts = {2: model.bigram_discounts, 3: model.trigram_discounts}
    unigrams = spark.sparkContext.broadcast(model.unigrams)
    lanes_per_shard = _plan_shard_replicas(texts, lexicon, waves)
    lane_offsets = lengths_to_offsets(lanes_per_shard)
    num_partitions = int(lanes_per_shard.sum())

    def replicate_counts(batches: Batches) -> Iterator[tuple]:
        for shard, spread, order, packet in iter_rows(slice_batches(batches, "packet")):
            for target_shard in (shard + np.arange(spread)) % len(lanes_per_shard):
                for lane in range(*lane_offsets[target_shard : target_shard + 2]):
                    yield lane, order, packet, b""

    def build_requests(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            doc_hashes = batch["doc"].to_numpy()
            ngrams, doc_indices = lexicon.value.trigrams(batch["text"])
            shards = lexicon.value.shard_of(ngrams)
            target_lanes = (
                lane_offsets[shards]
                + (doc_hashes >> 32)[doc_indices] % lanes_per_shard[shards]
            )
            for lane, *lane_ngrams, lane_doc_indices in kn.partition_ngrams(
                ngrams, doc_indices, target_lanes
            ):
                in_lane = np.bincount(lane_doc_indices, minlength=len(doc_hashes)) > 0
                packet = kn.pack_partition(
                    *lane_ngrams, (np.cumsum(in_lane) - 1)[lane_doc_indices]
                )
                yield lane, _REQUEST_KIND, packet, doc_hashes[in_lane].tobytes()

    def build_replies(batches: Batches) -> Iterator[tuple]:
        replies = _score_requests(batches, unigrams.value, discounts)
        while chunk := list(islice(replies, _PACKETS_PER_REPLY)):
            sums = np.concatenate(chunk)
            for partition_id, _, partition in kn.partition_entries(
                sums[:, 0], sums, (sums[:, 0] >> 32) % num_partitions
            ):
                yield partition_id, partition.T.tobytes()

    request_schema = "lane bigint, order bigint, packet binary, docs binary"
    count_tables = enumerate((model.hashed_unigrams, model.bigrams, model.trigrams), 1)
    counts = reduce(
        DataFrame.union,
        (
            table.select("shard", "spread", lit(order), "packet")
            for order, table in count_tables
        ),
    )

    def score_wave(wave: int) -> DataFrame:
        requests = (
            _map_rows(
                texts.filter(f"pmod(doc, {waves}) = {wave}"),
                build_requests,
                request_schema,
            )
            .union(_map_rows(counts, replicate_counts, request_schema))
            .repartitionById(num_partitions, expr("int(lane)"))
            .sortWithinPartitions("lane", desc("order"))
        )
        replies = _map_rows(requests, build_replies, "home bigint, sums binary")
        replies_by_doc = replies.repartitionById(num_partitions, expr("int(home)"))
        return materialize(
            replies_by_doc.mapInArrow(
                _aggregate_replies, "doc bigint, perplexity double"
            )
        )

    scores = reduce(DataFrame.union, map(score_wave, range(waves)))
    unigrams.unpersist()
    keyed_docs = documents.selectExpr("doc_id", "lang", _DOC_HASH_SQL)
    return materialize(keyed_docs.join(scores, "doc", "left").drop("doc"))


def apply_thresholds(scores: DataFrame, quantile: float = KEEP_QUANTILE) -> DataFrame:
    """Add ``max_perplexity``, the per-language ``quantile`` of the scores, and the ``kept`` flag.

    The threshold is rounded up by at most 0.1% and is inclusive. Rows with a null language form
    their own group. Rows with a null score are not kept.
    """
    binned = scores.selectExpr(
        "*",
        "struct(lang) AS language",
        f"ceil(ln(perplexity) * {_BINS_PER_NAT}) AS bin",
    )
    thresholds = materialize(
        binned.filter("bin IS NOT NULL")
        .groupBy("language", "bin")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY language ORDER BY bin) AS so_far",
            "sum(count) OVER (PARTITION BY language) AS total",
        )
        .filter(f"so_far >= {quantile} * total")
        .groupBy("language")
        .agg(expr("min(bin) AS last_bin"))
    )
    return join_materialized(
        binned, thresholds, ["language"], spread_by="doc_id", how="left"
    ).selectExpr(
        *scores.columns,
        f"exp(last_bin / {_BINS_PER_NAT}) AS max_perplexity",
        "nvl(bin <= last_bin, false) AS kept",
    )


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled documents whose labels all mark them as high quality and non-toxic."""
    label_summary = labels.groupBy("doc_id").agg(
        expr("every(quality <=> 1 AND toxic <=> 0) AS good")
    )
    trusted_ids = materialize(label_summary.filter("good").select("doc_id"))
    texts = documents.select("doc_id", "text")
    return join_materialized(
        texts, trusted_ids, ["doc_id"], spread_by="text", how="left_semi"
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the trusted documents, score all documents, and keep the best 90% per language.

    The trusted documents are scored too, and get low perplexity because they are training data.
    """
    documents = read_corpus(spark, data_dir)
    model = train_model(
        filter_trusted_documents(documents, read_corpus(spark, data_dir, "labels"))
    )
    return apply_thresholds(score_documents(documents, model))
