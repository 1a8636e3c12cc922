"""SentencePiece encoding with BPE-dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

Encoding starts from characters and processes a priority queue of candidate merges, highest score first and leftmost
on ties. A candidate is skipped if a hash of the seed, the document, its position and the merged piece falls below
the dropout rate. Different seeds give different segmentations of the same text, and task retries are deterministic.
"""

import heapq
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tallymill.llm.batches import (
    Columns,
    lengths_to_offsets,
    to_utf8_bytes,
    with_batch_columns,
)
from tallymill.llm.corpus import document_key, text_or_empty
from tallymill.llm.words import mix64

_SLICE_BYTES = 1 << 19
# Runs of up to 64 symbols use vectorized merging, in matrices of these heights. Longer runs use a heap.
_HEIGHTS = (4, 8, 16, 32, 64)
_GONE = _NO_PIECE = -1
_NO_CANDIDATE = 1 << 30


class _SymbolList:
    """A doubly linked list of symbols. ``offers`` holds the piece formed by merging each symbol with the next."""

    def __init__(
        self,
        symbols: np.ndarray,
        candidates: np.ndarray,
        salts: np.ndarray,
        threshold: int,
    ):
        self.symbols = symbols
        self.offers = candidates
        self.salts = salts
        self.threshold = threshold
        self._following = np.arange(1, len(symbols) + 1)
        self._preceding = np.arange(-1, len(symbols))

    def merge(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the candidate merges at ``left``. Return the positions of the previous, removed and next symbols."""
        right = self._following[left]
        after = self._following[right]
        before = self._preceding[left]
        self.symbols[left], self.symbols[right] = self.offers[left], _GONE
        self._following[left], self._preceding[after] = after, left
        return before, right, after


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, serialized: bytes):
        model = SentencePieceProcessor(model_proto=serialized)
        self._size = model.get_piece_size()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if (
            not model.is_byte(int(self._byte_ids[0]))
            or model.normalize("ﬁ  x") != "▁ﬁ▁▁x"
        ):
            raise ValueError(
                "lossless encoding needs a model with byte fallback, a dummy prefix and no normalisation"
            )

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_pieces = [
            piece
            for piece in range(self._size)
            if not any(check(piece) for check in special_checks)
        ]
        # Use real spaces in the pieces, so a literal "▁" in the text falls back to bytes and round-trips.
        ids = {
            model.id_to_piece(piece).replace("▁", " "): piece for piece in normal_pieces
        }

        piece_bytes = {piece: text.encode() for text, piece in ids.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(self._size)]
        )
        characters = {ord(text): piece for text, piece in ids.items() if len(text) == 1}
        self._character_ids = np.full(0x110000, _NO_PIECE, np.int32)
        self._character_ids[list(characters)] = list(characters.values())

        # The extra trailing entries are sentinels for index -1, which marks a missing piece or pair.
        self._priorities = np.full(self._size + 1, _NO_CANDIDATE, np.int32)
        scores = [-model.get_score(piece) for piece in normal_pieces]
        self._priorities[normal_pieces] = (
            np.unique(scores, return_inverse=True)[1] * _HEIGHTS[-1]
        )
        self._merges = self._list_merges(ids)
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._products = np.array([*self._merges.values(), _NO_PIECE], np.int32)

    def encode(
        self, texts: list[bytes], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as piece ids. The text's 64-bit key determines which merges are skipped."""
        symbols, offsets = self._characters(
            [b" " + text if text else text for text in texts]
        )
        lengths = np.diff(offsets)
        threshold = round(dropout * (1 << 32))
        salts = (
            np.repeat(keys - offsets[:-1], lengths) + np.arange(len(symbols))
        ).view(np.uint64)

        # Split into independent runs between characters that are not adjacent in any piece.
        pairs = self._pair_indexes(symbols[:-1], symbols[1:])
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = pairs < 0
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)

        sequence = _SymbolList(
            symbols,
            np.append(self._products[pairs], np.int32(_NO_PIECE)),
            salts,
            threshold,
        )
        for prev_height, height in zip((1, *_HEIGHTS), _HEIGHTS):
            in_range = (sizes > prev_height) & (sizes <= height)
            self._merge_side_by_side(
                sequence, starts[in_range], sizes[in_range], height
            )
        for start, size in zip(
            starts[sizes > _HEIGHTS[-1]], sizes[sizes > _HEIGHTS[-1]]
        ):
            run = slice(start, start + size)
            symbols[run] = self._merge_long_run(
                symbols[run].tolist(), salts[run].tolist(), threshold
            )

        is_active = symbols != _GONE
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_active)[offsets], symbols[is_active]
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Control ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        pieces = pa.ListArray.from_arrays(
            offsets, self._spellings.take(ids.flatten()).fill_null(b"")
        )
        return [
            text.decode(errors="replace").removeprefix(" ")
            for text in pc.binary_join(pieces, b"").to_pylist()
        ]

    def _list_merges(self, ids: dict[str, int]) -> dict[int, int]:
        """Map each pair to its merged piece. Character pairs found only inside longer pieces map to ``_NO_PIECE``."""
        merges = {}
        for text, piece in ids.items():
            for split in range(1, len(text)):
                if text[split - 1] in ids and text[split] in ids:
                    merges.setdefault(
                        ids[text[split - 1]] * self._size + ids[text[split]], _NO_PIECE
                    )
                if text[:split] in ids and text[split:] in ids:
                    merges[ids[text[:split]] * self._size + ids[text[split:]]] = piece
        return merges

    def _characters(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols, one per known character or fallback byte, and each text's offset into them."""
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        is_lead_byte = data & 0xC0 != 0x80
        code_points = np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")
        character_ids = self._character_ids.take(code_points)[
            np.cumsum(is_lead_byte) - 1
        ]
        is_symbol = is_lead_byte | (character_ids == _NO_PIECE)
        symbols = np.where(
            character_ids == _NO_PIECE, self._byte_ids.take(data), character_ids
        )
        return (
            symbols[is_symbol],
            lengths_to_offsets(is_symbol)[
                lengths_to_offsets([len(text) for text in texts])
            ],
        )

    def _pair_indexes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) * self._size + right)

    def _merge_side_by_side(
        self, sequence: _SymbolList, starts: np.ndarray, sizes: np.ndarray, height: int
    ) -> None:
        """Merge many runs at once. Each run's priority queue is a matrix column, with one row per candidate."""
        rows = np.arange(height, dtype=np.int32)[:, None]
        candidates = np.where(
            rows < sizes - 1,
            sequence.offers.take(starts + rows, mode="clip"),
            _NO_PIECE,
        )
        queues = self._priorities[candidates] + rows
        while len(runs := np.flatnonzero((best := queues.min(axis=0)) < _NO_CANDIDATE)):
            row = best[runs] & (_HEIGHTS[-1] - 1)
            queues[row, runs] = _NO_CANDIDATE
            left = starts[runs] + row
            accepted = np.flatnonzero(
                _should_merge(
                    sequence.salts[left],
                    sequence.offers[left].astype(np.uint64),
                    sequence.threshold,
                )
            )
            runs, left = runs[accepted], left[accepted]

            before, right, after = sequence.merge(left)
            start = starts[runs]
            queues[right - start, runs] = _NO_CANDIDATE
            for first, second, in_bounds in (
                (before, left, left > start),
                (left, after, after < start + sizes[runs]),
            ):
                valid = np.flatnonzero(in_bounds)
                first, second = first[valid], second[valid]
                pieces = self._products[
                    self._pair_indexes(
                        sequence.symbols[first], sequence.symbols[second]
                    )
                ]
                sequence.offers[first] = pieces
                row = first - start[valid]
                queues[row, runs[valid]] = self._priorities[pieces] + row

    def _merge_long_run(
        self, symbols: list[int], salts: list[int], threshold: int
    ) -> list[int]:
        end = len(symbols)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < end:
                piece = self._merges.get(
                    symbols[left] * self._size + symbols[right], _NO_PIECE
                )
                if piece != _NO_PIECE:
                    heapq.heappush(
                        heap,
                        (
                            int(self._priorities[piece]),
                            left,
                            right,
                            next_pos[right],
                            piece,
                        ),
                    )

        for position in range(end):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, after, piece = heapq.heappop(heap)
            is_current = (
                symbols[left] != _GONE
                and next_pos[left] == right
                and next_pos[right] == after
            )
            if is_current and _should_merge(salts[left], piece, threshold):
                symbols[left], symbols[right], next_pos[left], prev_pos[after] = (
                    piece,
                    _GONE,
                    after,
                    left,
                )
                push_candidate(prev_pos[left], left)
                push_candidate(left, after)
        return symbols


def _should_merge(
    salts: np.ndarray | int, pieces: np.ndarray | int, threshold: int
) -> np.ndarray | bool:
    return mix64(salts ^ pieces << 32) >> 32 >= threshold


@lru_cache(maxsize=2)
def _load_piece_model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def with_piece_ids(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``ids``: each text encoded with a SentencePiece BPE model, skipping merges with probability ``dropout``.

    A ``dropout`` of 0 gives the model's standard encoding, and 1 gives single characters. A null or empty text has
    no ids, and long texts are never truncated. Rows with the same id (including null) and text get the same
    segmentation. Extra columns pass through, an existing ``ids`` is overwritten, and empty input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout is a share from 0 to 1, not {dropout}")
    serialized = Path(model_path).read_bytes()

    def encode(texts: pa.Array, keys: pa.Array) -> Columns:
        return [
            _load_piece_model(serialized).encode(
                to_utf8_bytes(texts), keys.to_numpy(), dropout
            )
        ]

    inputs = [text_or_empty(), xxhash64(lit(seed), document_key())]
    return with_batch_columns(docs, inputs, "ids array<int>", encode, _SLICE_BYTES)


def with_decoded_text(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``decoded``: the text decoded from each row's ``ids``. Null ids decode to an empty string."""
    serialized = Path(model_path).read_bytes()

    def decode(ids: pa.ListArray) -> Columns:
        return [_load_piece_model(serialized).decode(ids)]

    return with_batch_columns(df, [col("ids")], "decoded string", decode)
