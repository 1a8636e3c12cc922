"""Text scoring with a causal self-attention model trained on the corpus itself.

Training runs for one epoch, using iterative parameter mixing (McDonald, Hall and Mann, 2010). Texts are
hash-partitioned into shards of bounded size. In each round, every task runs gradient descent on one shard from
the same initial weights, and the results are averaged. The first round uses one shard, and each later round uses
eight times as many as the previous one.
"""

import math
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, pmod, xxhash64
from sentencepiece import SentencePieceProcessor

from tallymill.llm.attention import LEARNING_RATE_SCALES, Architecture, Network, Windows
from tallymill.llm.batches import (
    Columns,
    pack_lists,
    summarize_partitions,
    sum_to_vector,
    with_batch_columns,
)
from tallymill.llm.learning import Adam
from tallymill.llm.words import (
    WordMeasure,
    WordBatch,
    WordwiseEncoder,
    with_word_measures,
)

SHARD_SUBWORDS = 4_000_000
_GROWTH_FACTOR = 8
_INITIAL_LEARNING_RATE = 0.02
_POSITIONS_PER_BATCH = 4096
_ID_TYPE = np.dtype("<u2")
# Weight updates are shuffled as packed chunks. With one row per weight, they would be larger than the shard's texts.
_RUNS = "amounts binary, position int"
_RUN_LENGTH = 4096
_AMOUNT_TYPE = np.dtype("<f4")


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the boundary token id that starts and ends every text, and the training subword count."""

    network: Network
    boundary: int
    trained_subwords: int

    def windows(self, subwords: pa.Array, length: int | None = None) -> Windows:
        texts = [np.frombuffer(ids, _ID_TYPE) for ids in subwords.to_pylist()]
        architecture = self.network.architecture
        return Windows(
            texts,
            self.boundary,
            replace(architecture, window=length or architecture.window),
        )

    def scores(self, subwords: pa.Array) -> np.ndarray:
        """Return each text's log10 probability. Long windows reduce overlap without changing the result."""
        windows = self.windows(
            subwords, self.network.architecture.context + _POSITIONS_PER_BATCH
        )
        return windows.sums_by_text(
            starmap(self.network.log10_probabilities, windows.batches(1))
        )

    @property
    def batch_size(self) -> int:
        return max(_POSITIONS_PER_BATCH // self.network.architecture.window, 1)


def with_subwords(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``subwords``: the SentencePiece ids of each text's ASCII-lowercased words, packed as 16-bit integers.

    Training reads the result several times, so materialize it first. A null or blank text has no subwords.
    """
    return with_word_measures(docs, build_subword_measure(model_path))


def build_subword_measure(model_path: str) -> WordMeasure:
    """Build the measure used by ``with_subwords``, so it can be computed in the same pass as other measures."""
    serialized = Path(model_path).read_bytes()
    if (
        SentencePieceProcessor(model_proto=serialized).get_piece_size()
        > np.iinfo(_ID_TYPE).max + 1
    ):
        raise ValueError(f"the ids of {model_path} do not fit 16 bits")

    def encode(words: WordBatch) -> Columns:
        return [pack_lists(_load_encoder(serialized).ids_of(words), _ID_TYPE)]

    return WordMeasure("subwords binary", encode)


def train_language_model(
    encoded: DataFrame,
    model_path: str,
    architecture: Architecture = Architecture(),
    shard_subwords: int = SHARD_SUBWORDS,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``subwords`` of every row, including duplicates. Empty input gives a near-uniform model."""
    tokenizer = SentencePieceProcessor(model_file=model_path)
    size = tokenizer.get_piece_size()
    boundary = tokenizer.eos_id()
    texts = encoded.select(
        _subwords_or_empty().alias("subwords"),
        xxhash64(lit(seed), "doc_id", "subwords").alias("lot"),
    )

    partial_counts = summarize_partitions(
        texts.drop("lot"),
        "position int, amount bigint",
        partial(_count, size, boundary),
    )
    counts = sum_to_vector(partial_counts, size)
    starts_word = np.array(
        [
            tokenizer.id_to_piece(piece).startswith("▁") or piece == boundary
            for piece in range(size)
        ]
    )
    model = LanguageModel(
        Network(architecture, counts, starts_word, seed), boundary, int(counts.sum())
    )

    num_shards = math.ceil(model.trained_subwords / shard_subwords)
    first_shard = 0
    max_tasks = 1
    rate = _INITIAL_LEARNING_RATE
    while first_shard < num_shards:
        num_tasks = min(max_tasks, num_shards - first_shard)
        shard = pmod("lot", lit(num_shards)) - first_shard
        partitioned = texts.filter(shard.between(0, num_tasks - 1)).repartitionById(
            num_tasks, shard.cast("int")
        )
        train_fn = partial(_train_shard, model, rate, seed)
        updates = summarize_partitions(
            partitioned.sortWithinPartitions("lot"), _RUNS, train_fn
        )
        chunks = (
            summarize_partitions(
                updates.repartition("position"), _RUNS, _sum_weight_updates
            )
            .toArrow()
            .sort_by("position")
        )
        sums = np.frombuffer(b"".join(chunks["amounts"].to_pylist()), _AMOUNT_TYPE)
        if len(sums) and sums[-1]:
            model.network.load(model.network.flat_weights() + sums[:-1] / sums[-1])
        first_shard = first_shard + num_tasks
        max_tasks = max_tasks * _GROWTH_FACTOR
        rate = rate / 2
    return model


def with_log_probability(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, the log10 probability of a row's ``subwords`` plus the EOS token, and ``n_subwords``.

    Texts of any length are split into overlapping windows that score each subword once, with its full context.
    For a null or empty text, only the EOS token is scored. Rows are scored independently, regardless of their ids.
    Extra columns pass through unless an output column overwrites them, and empty input returns no rows.
    """
    counted = encoded.withColumn(
        "n_subwords", floor(F.length(_subwords_or_empty()) / _ID_TYPE.itemsize) + 1
    )
    return with_batch_columns(
        counted,
        [_subwords_or_empty()],
        "score double",
        lambda subwords: [model.scores(subwords)],
    )


def _subwords_or_empty() -> Column:
    return coalesce("subwords", lit(b""))


@lru_cache(maxsize=1)
def _load_encoder(serialized: bytes) -> WordwiseEncoder:
    return WordwiseEncoder(
        partial(SentencePieceProcessor(model_proto=serialized).encode, num_threads=1),
        500_000,
    )


def _count(
    size: int, boundary: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(size, np.int64)
    for batch in slices:
        counts += np.bincount(
            np.frombuffer(b"".join(batch["subwords"].to_pylist()), _ID_TYPE),
            minlength=size,
        )
        counts[boundary] += len(batch)
    yield np.flatnonzero(counts), counts[counts > 0]


def _train_shard(
    model: LanguageModel, rate: float, seed: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Train on one shard. Yield the weight deltas scaled by the window count, followed by the count itself."""
    network = deepcopy(model.network)
    rng = np.random.default_rng(seed)
    num_windows = 0
    optimizer = Adam(network.weights, LEARNING_RATE_SCALES)
    for batch in slices:
        windows = model.windows(batch["subwords"])
        for inputs, targets in windows.batches(
            model.batch_size, rng.permutation(len(windows))
        ):
            embedding_ids = network.used_embeddings(inputs)
            optimizer.step(
                network.gradients(inputs, targets, embedding_ids),
                rate,
                {"embeddings": embedding_ids},
            )
        num_windows += len(windows)
    updates = (
        np.append(network.flat_weights() - model.network.flat_weights(), 1)
        * num_windows
    ).astype(_AMOUNT_TYPE)
    offsets = np.arange(0, len(updates), _RUN_LENGTH)
    yield [
        updates[offset : offset + _RUN_LENGTH].tobytes() for offset in offsets
    ], offsets


def _sum_weight_updates(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums = {}
    for batch in slices:
        for chunk, offset in zip(
            batch["amounts"].to_pylist(), batch["position"].to_pylist()
        ):
            sums[offset] = sums.get(offset, 0) + np.frombuffer(
                chunk, _AMOUNT_TYPE
            ).astype(np.float64)
    yield [chunk.astype(_AMOUNT_TYPE).tobytes() for chunk in sums.values()], list(sums)
