"""Trains a Katz backoff language model on a corpus of any size, and scores documents with it.

Based on Katz, "Estimation of probabilities from sparse data" (1987). N-grams are not pruned. Each
order is materialised as a sharded table, and tokens are routed to the shard that owns their
context. If a token's n-gram is not found, the backoff weight is applied and the token is forwarded
to the next lower order.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wheeltrack.llm.arrays import (
    HashIndex,
    changes,
    hash_columns,
    iter_chunks,
    mix64,
    lengths_to_offsets,
    stable_argsort,
    sum_by_hash,
)
from wheeltrack.llm.ngram_tables import (
    MAX_DISCOUNTED_COUNT,
    Discounts,
    NgramEntries,
    NgramColumns,
    Level,
    Unigrams,
    count_of_counts,
    compute_backoff_weights,
)
from wheeltrack.llm.packets import (
    FAN_OUT,
    PACKET_COLUMNS,
    ShardPartitioner,
    sum_packets_by_key,
    iter_packet_chunks,
    unpack_all_packets,
    pack_columns,
    unpack_columns,
)
from wheeltrack.llm.tables import store, store_uncompressed
from wheeltrack.llm.vocabulary import (
    FIRST_WORD,
    START,
    Vocabulary,
    WordCounts,
    encode_corpus,
    read_blocks,
)
from wheeltrack.storage import release_materialized

DEFAULT_ORDER = 3

# Log probabilities are summed as fixed-point integers, so scores don't depend on summation order.
_SCORE_UNIT = 2.0**-32


@dataclass(frozen=True)
class ShardLayout:
    """Sharding and partitioning settings for a model. They do not affect scores.

    There is one shard per `shard_tokens` training tokens. Hot contexts and n-grams, those that
    would fill a tenth of a shard, are shared with all tasks, up to `max_head` of each. Tables have
    up to `max_parts` partitions, which are processed sequentially to limit shuffle space.
    """

    shard_tokens: int = 1_000_000
    max_head: int = 1_000_000
    shards_per_part: int = 32
    max_parts: int = 3
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class KatzModel:
    """A trained model. `tables` maps each order >= 2 to its shards, partitioned by `part`."""

    vocabulary: Vocabulary
    top: Level | Unigrams
    tables: dict[int, DataFrame]
    shards: ShardPartitioner
    n_parts: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents from outside the training corpus; see `score_documents`."""
        return _scores(self, encode_corpus(docs, lit(False), self.vocabulary)[0])

    def part(self, shard_col: str = "shard") -> Column:
        return expr(f"{shard_col} div {self.shards.first_range}") % self.n_parts


def train_katz(
    docs: DataFrame, order: int = DEFAULT_ORDER, layout: ShardLayout = ShardLayout()
) -> KatzModel:
    """Train a model on all documents. Its tables persist until the application ends."""
    corpus, vocabulary = encode_corpus(docs, lit(True))
    model = _train(corpus, vocabulary, order, layout)
    release_materialized(corpus)
    return model


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = DEFAULT_ORDER,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Train on the rows where `is_training` is true, then score every row.

    A text's tokens are its words, with A to Z lowercased, plus one end token. The result has
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the
    text's log10 probability under a unigram baseline with add-0.5 smoothing (`base_score`) and
    under the model (`score`).

    A null or empty text has only the end token. Without training rows, every token is unknown and
    has probability 1, so all scores are 0. Null ids are kept, each duplicate row is counted and
    scored separately, and other columns are ignored. Empty input gives empty output.
    """
    corpus, vocabulary = encode_corpus(docs, is_training)
    release_materialized(vocabulary.ids)
    model = _train(corpus, vocabulary, order, layout)
    scores = _scores(model, corpus)
    release_materialized(*model.tables.values())
    return scores


def _ngrams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> NgramColumns:
    """Return the n-gram ending at each token, left-padding each text with `START`."""
    grams = [tokens]
    starts = lengths_to_offsets(lengths)[:-1]
    while len(grams) < order:
        grams.insert(0, np.roll(grams[0], 1))
        grams[0][starts] = START
    return grams


def _count_distinct_ngrams(grams: NgramColumns) -> list[np.ndarray]:
    """Return the columns of the distinct n-grams, followed by a column of their counts."""
    unique_indices, counts = sum_by_hash(hash_columns(grams), np.ones_like(grams[0]))
    return [*(words.take(unique_indices) for words in grams), counts]


def _train(
    corpus: DataFrame, vocabulary: Vocabulary, order: int, layout: ShardLayout
) -> KatzModel:
    if order < 2:
        raise ValueError("a backoff model needs an order of 2 or more")
    word_counts = vocabulary.counts
    n_shards = math.ceil(word_counts.n_tokens / layout.shard_tokens)
    n_parts = min(n_shards // layout.shards_per_part + 1, layout.max_parts)
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    partitioner = ShardPartitioner(max(n_shards, n_cores), layout.fan_out)
    model = KatzModel(vocabulary, Unigrams.of(word_counts), {}, partitioner, n_parts)

    hot_threshold = max(
        layout.shard_tokens / 10, word_counts.n_tokens / layout.max_head
    )
    n_hot_words = word_counts.n_words[word_counts.counts > hot_threshold].sum()
    hot_keys = hash_columns([FIRST_WORD + np.arange(n_hot_words)])
    for n in range(2, order + 1):
        counts_df = _count_ngrams(corpus, model, n)
        sums = [F.sum(col("count_counts")[r]) for r in range(MAX_DISCOUNTED_COUNT + 1)]
        discounts = Discounts.good_turing(
            [total or 0 for total in counts_df.agg(*sums).first()]
        )
        contexts = np.append(hot_keys, hash_columns(np.full((n - 1, 1), START)))
        hot_entries = _build_hot_entries(
            counts_df, contexts, hot_threshold, discounts, model.top.discounts
        )
        level = Level(n, discounts, hot_entries, model.top)
        hot_keys = hot_entries.grams
        shards_df = _build_shards(counts_df, level, partitioner)
        table = store_uncompressed(
            shards_df.withColumn("part", model.part("home")), ["part"]
        )
        release_materialized(counts_df)
        model = KatzModel(
            vocabulary, level, model.tables | {n: table}, partitioner, n_parts
        )
    return model


def _count_ngrams(corpus: DataFrame, model: KatzModel, order: int) -> DataFrame:
    """Return packed `records` of each n-gram, its count, and its lower-order count and total.

    N-grams are pre-aggregated map-side, then merged in the shard that owns their suffix.
    """
    lower, partitioner = model.top, model.shards

    def count_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            tokens = block.tokens[block.training.repeat(block.lengths)]
            grams = _ngrams(tokens, block.lengths[block.training], order)
            partial_counts = map(_count_distinct_ngrams, iter_chunks(grams))
            yield partitioner.address(
                partial_counts, lambda first, *rest: lower.route(rest[:-1], first)
            )

    def merge_counts(packets: pa.Table, shard: NgramEntries | None) -> pa.Table:
        if not len(packets):
            return pa.table({})
        *grams, counts = unpack_all_packets(packets)
        unique_indices, counts = sum_by_hash(hash_columns(grams), counts)
        # Sort so that adjacent records are similar and compress well.
        sort_order = stable_argsort(grams[1].take(unique_indices))
        unique_indices, counts = unique_indices.take(sort_order), counts.take(
            sort_order
        )
        grams = [words.take(unique_indices) for words in grams]
        lower_stats = [
            lower.look_up(chunk, shard)[:2] for chunk in iter_chunks(grams[1:])
        ]
        records = pack_columns([*grams, counts, *np.hstack(lower_stats)])
        return pa.table(
            {"records": [records], "count_counts": [count_of_counts(counts)]}
        )

    schema = "records binary, count_counts array<long>"
    packets = corpus.mapInArrow(count_in_blocks, PACKET_COLUMNS)
    if isinstance(lower, Unigrams):
        by_shard = partitioner.deliver(packets).groupBy("shard")
        return store_uncompressed(
            by_shard.applyInArrow(lambda group: merge_counts(group, None), schema)
        )
    table = model.tables[lower.order]
    counts_df = partitioner.visit(
        packets,
        table,
        lambda group, stored: merge_counts(group, lower.open_shard(stored)),
        schema,
    )
    return store_uncompressed(counts_df)


def _unpack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        unpack_columns(records.as_py())
        for batch in batches
        for records in batch["records"]
    )


def _build_hot_entries(
    counts_df: DataFrame,
    contexts: np.ndarray,
    min_count: float,
    discounts: Discounts,
    lower_discounts: Discounts,
) -> NgramEntries:
    """Build the entries for `contexts` and for the n-grams seen more than `min_count` times."""
    column_names = ["is_context", "key", "seen", "freed", "lower"]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = HashIndex(contexts)
        for records in _unpack_records(batches):
            # A context is at least as frequent as its n-grams, so this keeps every hot n-gram.
            hot_records = records.take(index.select(hash_columns(records[:-4])), axis=1)
            *grams, counts, lower_counts, lower_totals = hot_records
            selections = (hash_columns(grams), counts > min_count), (
                hash_columns(grams[:-1]),
                ...,
            )
            for is_context, (keys, mask) in enumerate(selections):
                keys, observed = keys[mask], counts[mask]
                lower_mass = (
                    lower_discounts.kept(lower_counts[mask]) / lower_totals[mask]
                )
                unique_indices, *sums = sum_by_hash(
                    keys, observed, observed - discounts.kept(observed), lower_mass
                )
                context_flags = np.full(len(unique_indices), bool(is_context))
                yield pa.record_batch(
                    [context_flags, keys[unique_indices].view(np.int64), *sums],
                    column_names,
                )

    schema = "is_context boolean, key long, seen long, freed double, lower double"
    partial_sums = counts_df.select("records").mapInArrow(compute_partial_sums, schema)
    sums = partial_sums.groupBy(*column_names[:2]).sum(*column_names[2:]).toArrow()
    is_context, keys, observed, discount_mass, lower_mass = (
        column.to_numpy() for column in sums.columns
    )
    keys = keys.view(np.uint64)
    weights = compute_backoff_weights(
        observed[is_context], discount_mass[is_context], lower_mass[is_context]
    )
    return NgramEntries(
        keys[is_context], *weights, keys[~is_context], observed[~is_context]
    )


def _build_shards(
    counts_df: DataFrame, level: Level, partitioner: ShardPartitioner
) -> DataFrame:
    """Shuffle n-grams by context to compute each context's total count and backoff weight."""

    def route_by_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _unpack_records(batches):
            yield partitioner.address(
                [records], lambda *cols: level.route(cols[: level.order], cols[0])
            )

    def build_shard(packets: pa.Table) -> pa.Table:
        contexts, followers = level.build_shard(unpack_all_packets(packets))
        shard_id = packets["shard"][:1]
        return pa.table(
            {"home": shard_id, "contexts": [contexts], "followers": [followers]}
        )

    packets = partitioner.deliver(
        counts_df.select("records").mapInArrow(route_by_context, PACKET_COLUMNS)
    )
    schema = "home long, contexts binary, followers binary"
    return packets.groupBy("shard").applyInArrow(build_shard, schema)


def _scores(model: KatzModel, corpus: DataFrame) -> DataFrame:
    """Score an encoded corpus as in `score_documents`. Releases `corpus` as a side effect."""
    top = model.top
    partitioner = model.shards
    n_parts = model.n_parts

    def get_requests(part: int) -> DataFrame:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in read_blocks(batches):
                grams = _ngrams(block.tokens, block.lengths, top.order)
                row_ids = block.rows.repeat(block.lengths)
                yield partitioner.address(
                    [(*grams, row_ids)], top.route_tokens, slice(part, None, n_parts)
                )

        return corpus.mapInArrow(build_requests, PACKET_COLUMNS)

    def sum_scores(packets: pa.Table) -> pa.Table:
        row_ids, costs = sum_packets_by_key(packets)
        return pa.table({"row": row_ids, "score": -costs * _SCORE_UNIT})

    baselines = store(_unigram_baselines(corpus, model.vocabulary.counts))
    results = _score_with_backoff(model, top, get_requests, [corpus])
    costs = reduce(DataFrame.union, results).filter(~col("backs_off")).drop("backs_off")
    totals = (
        partitioner.deliver(costs)
        .groupBy("shard")
        .applyInArrow(sum_scores, "row long, score double")
    )
    scores = store(baselines.join(totals, "row").drop("row"))
    release_materialized(baselines, *results)
    return scores


def _score_with_backoff(
    model: KatzModel,
    level: Level,
    get_requests: Callable[[int], DataFrame],
    to_release: list[DataFrame],
) -> list[DataFrame]:
    """Look up tokens at one order, recursing to lower orders for those that back off.

    Each request holds a token's n-gram and its document's row id. The materialised results hold
    packets of the tokens that back off (flagged by `backs_off`) and packets of each document's
    cost: the negative log of its tokens' probability factors.
    """
    lower, partitioner = level.lower, model.shards

    def score_shard(packets: pa.Table, stored_shard: pa.Table) -> pa.Table:
        shard = level.open_shard(stored_shard)
        costs = [np.empty((2, 0), np.int64)]
        backoff_requests = []
        for *grams, row_ids in iter_packet_chunks(packets):
            factors, backs_off = level.factors(grams, shard)
            unseen = np.flatnonzero(backs_off)
            if isinstance(lower, Unigrams):
                factors[unseen] *= lower.probabilities(grams[1].take(unseen))
            else:
                backoff_requests.append(
                    [column.take(unseen) for column in (*grams[1:], row_ids)]
                )
            costs.append(
                _sum_costs_by_run(
                    row_ids, np.rint(np.log10(factors) / -_SCORE_UNIT).astype(int)
                )
            )
        costs = np.hstack(costs)
        costs = _sum_costs_by_run(*costs.take(stable_argsort(costs[0]), axis=1))
        outputs = {
            False: partitioner.address([costs], lambda row_ids, _: mix64(row_ids >> 8))
        }
        if backoff_requests:
            outputs[True] = partitioner.address(backoff_requests, lower.route_tokens)
        return pa.Table.from_batches(
            batch.append_column("backs_off", pa.repeat(backs_off, len(batch)))
            for backs_off, batch in outputs.items()
        )

    results = []
    for part in range(model.n_parts):
        table = model.tables[level.order].filter(col("part") == part)
        schema = f"{PACKET_COLUMNS}, backs_off boolean"
        results.append(
            store_uncompressed(
                partitioner.visit(get_requests(part), table, score_shard, schema)
            )
        )
    release_materialized(*to_release)
    if isinstance(lower, Unigrams):
        return results
    backoff_df = reduce(DataFrame.union, results).filter("backs_off").drop("backs_off")
    return results + _score_with_backoff(
        model, lower, lambda part_id: backoff_df.filter(model.part() == part_id), []
    )


def _sum_costs_by_run(row_ids: np.ndarray, costs: np.ndarray) -> list[np.ndarray]:
    """Return the row id and total cost of each run of consecutive equal row ids."""
    starts = np.flatnonzero(changes(row_ids))
    return [row_ids.take(starts), np.add.reduceat(costs, starts)]


def _unigram_baselines(corpus: DataFrame, word_counts: WordCounts) -> DataFrame:
    """Compute each document's token counts and smoothed unigram baseline score."""
    smoothed_total = word_counts.n_tokens + 0.5 * (word_counts.n_words.sum() + 1)

    def compute_baselines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            counts = word_counts.of(block.tokens)
            starts = lengths_to_offsets(block.lengths)[:-1]
            log_probs = np.log10((counts + 0.5) / smoothed_total)
            yield pa.record_batch(
                {
                    "row": block.rows,
                    "doc_id": block.doc_ids,
                    "held_out": ~block.training,
                    "n_tokens": block.lengths,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "train_tokens": np.full(len(starts), word_counts.n_tokens),
                    "base_score": np.add.reduceat(log_probs, starts),
                }
            )

    return corpus.mapInArrow(
        compute_baselines,
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double",
    )
