"""Word-level BPE vocabulary and merge rules, with exact encoding for words missing from the lexicon.

The tokenizers library is used only to normalize and pre-tokenize, because token IDs depend on its Unicode tables.
"""

import heapq
import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardsieve.llm.batches import lengths_to_offsets, concat_lists, group_into_lists

# Pieces of up to this many bytes use the vectorized merge; longer pieces are merged individually.
MATRIX_WIDTH = 48
# In string pieces, added token n is represented by this code point plus n, outside the byte-level alphabet.
_FIRST_PLACEHOLDER = 0x200


class Vocabulary:
    """Vocabulary of a byte-level BPE tokenizer that uses an end-of-word suffix and drops whitespace."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        splitter_config = {
            **config,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(splitter_config))
        _validate_tokenizer(config, self._splitter)

        token_to_id = model["vocab"]
        word_suffix = model["end_of_word_suffix"]
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | added_tokens).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.large_string(),
        )

        self._stand_ins = {
            token: chr(_FIRST_PLACEHOLDER + i) for i, token in enumerate(added_tokens)
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added = re.compile(f"({added_pattern or '(?!)'})")
        # Token ID of each character in non-final (row 0) and final (row 1) position within a piece.
        self._symbols = np.zeros((2, _FIRST_PLACEHOLDER + len(added_tokens)), np.int64)
        self._symbols[:, _FIRST_PLACEHOLDER:] = list(added_tokens.values())
        for character in ByteLevel.alphabet():
            self._symbols[:, ord(character)] = (
                token_to_id[character],
                token_to_id[character + word_suffix],
            )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranked_pairs = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in pairs],
            dtype=np.int64,
        )
        self._merged = np.array(
            [token_to_id[left + right] for left, right in pairs], np.int64
        )

    def encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """Encode each word by merging its lowest-ranked pair, leftmost first, until no merge applies."""
        pieces_by_word = list(self._split(words))
        pieces = [piece for word_pieces in pieces_by_word for piece in word_pieces]
        offsets = lengths_to_offsets([len(piece) for piece in pieces])
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        symbols = self._symbols[0, code_points]
        symbols[offsets[1:] - 1] = self._symbols[1, code_points[offsets[1:] - 1]]

        merged = list(self._merge_short(symbols, offsets))
        for piece_idx in np.flatnonzero(np.diff(offsets) > MATRIX_WIDTH):
            ids = self._merge_long(symbols[offsets[piece_idx] : offsets[piece_idx + 1]])
            merged.append((np.full(len(ids), piece_idx), ids))
        piece_indices, ids = (
            np.concatenate(arrays) for arrays in zip(*merged, strict=True)
        )
        ids_by_piece = group_into_lists(
            piece_indices, ids.astype(np.int32), len(pieces)
        )
        return concat_lists(
            ids_by_piece,
            lengths_to_offsets([len(word_pieces) for word_pieces in pieces_by_word]),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each ID list to space-joined tokens, keeping end-of-word suffixes and skipping null and unknown IDs."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        separator = pa.scalar(" ", pa.large_string())
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), separator
        )

    def _split(self, words: Sequence[str]) -> Iterator[list[str]]:
        """Pre-tokenize each word into pieces in the byte-level alphabet. Merges never cross piece boundaries."""
        normalizer = self._splitter.normalizer
        pre_tokenize = self._splitter.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer is not None else str
        for word in words:
            pieces = []
            for part in self._added.split(word):
                if part in self._stand_ins:
                    pieces.append(self._stand_ins[part])
                else:
                    pieces += [piece for piece, _ in pre_tokenize(normalize(part))]
            yield pieces

    def _ranks(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's merge rank with its successor on the last axis, or the merge count if no rule applies."""
        pairs = symbols[..., :-1] << 32 | symbols[..., 1:]
        ranks = np.full(symbols.shape, -1)
        ranks[..., :-1] = self._ranked_pairs.get_indexer(pairs.ravel()).reshape(
            pairs.shape
        )
        return np.where(ranks < 0, len(self._merged), ranks)

    def _merge_short(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge short pieces in equal-length batches, yielding ``(piece_indices, ids)``.

        Each merge shortens a row by one symbol, which moves it into the next batch.
        """
        lengths = np.diff(offsets)
        piece_indices = np.empty(0, np.int64)
        rows = np.empty((0, MATRIX_WIDTH), np.int64)
        for width in range(MATRIX_WIDTH, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            piece_indices = np.concatenate([piece_indices, new_indices])
            rows = np.concatenate(
                [rows, symbols[offsets[new_indices, None] + np.arange(width)]]
            )
            ranks = self._ranks(rows)
            positions = ranks.argmin(axis=1)
            min_ranks = ranks.min(axis=1)
            done = min_ranks == len(self._merged)
            yield np.repeat(piece_indices[done], width), rows[done].ravel()
            piece_indices = piece_indices[~done]
            rows = rows[~done]
            positions = positions[~done]
            min_ranks = min_ranks[~done]
            rows = np.where(
                np.arange(width - 1) < positions[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), positions] = self._merged[min_ranks]

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """Merge one piece in O(n log n) time, using a heap of candidate pairs and a linked list of symbols."""
        symbols, end = piece.tolist(), len(piece)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_idx[left] < end:
                pair = symbols[left] << 32 | symbols[next_idx[left]]
                if pair in self._ranked_pairs:
                    heapq.heappush(heap, (self._ranked_pairs.get_loc(pair), left, pair))

        for position in range(end):
            push_candidate(position)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_idx[left]
            if (
                symbols[left] is not None
                and right < end
                and pair == symbols[left] << 32 | symbols[right]
            ):
                symbols[left], symbols[right] = int(self._merged[rank]), None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return np.array([symbol for symbol in symbols if symbol is not None])


def _validate_tokenizer(config: dict, tokenizer: Tokenizer) -> None:
    model = config["model"]
    pre_tokenizer = tokenizer.pre_tokenizer
    sample_pieces = (
        [piece for piece, _ in pre_tokenizer.pre_tokenize_str("a é")]
        if pre_tokenizer is not None
        else []
    )
    requirements = {
        "BPE with an end-of-word suffix": model.get("type") == "BPE"
        and model.get("end_of_word_suffix"),
        "a byte-level pre-tokenizer that drops white space": sample_pieces
        == ["a", "Ã©"],
        "plain merging": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "added tokens that match as written": not any(
            token["normalized"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        ),
        "no decoder": config["decoder"] is None,
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"Cannot use this tokenizer; it needs {', '.join(unmet)}")
