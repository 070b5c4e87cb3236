"""A minimal acyclic finite-state transducer from words to id lists (Mihov and Maurel, 2001), stored in flat arrays.

Each arc consumes one byte and emits the remaining common prefix of the ids of all words reachable through it.
Emitting outputs as early as possible lets different words share the states of their common suffixes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from cardsieve.llm.batches import lengths_to_offsets, byte_view, search_sorted

# End-of-word marker; this byte never occurs in UTF-8.
_END = 0xFF


@dataclass(frozen=True)
class Transducer:
    """A transducer with arcs sorted by key, ``state * 256 + byte``. State 0 is final; the last state is initial."""

    keys: np.ndarray
    targets: np.ndarray
    output_bounds: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[str, Sequence[int]]) -> "Transducer":
        """Build the minimal transducer that maps exactly the words in ``lexicon`` to their ids."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
        ) -> int:
            arcs = []
            for byte, group in groupby(entries, key=lambda entry: entry[0][depth]):
                subtree = list(group)
                output_prefix = (
                    subtree[0][1]
                    if len(subtree) == 1
                    else commonprefix([ids for _, ids in subtree])
                )
                target = (
                    0
                    if byte == _END
                    else build_state(subtree, depth + 1, len(output_prefix))
                )
                arcs.append((byte, output_prefix[n_emitted:], target))
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            sorted(
                (word.encode() + bytes([_END]), tuple(ids))
                for word, ids in lexicon.items()
            ),
            0,
            0,
        )
        arc_outputs = [ids for arcs in states for _, ids, _ in arcs]
        return cls(
            keys=np.array(
                [
                    state << 8 | byte
                    for arcs, state in states.items()
                    for byte, _, _ in arcs
                ],
                np.int64,
            ),
            targets=np.array(
                [target for arcs in states for _, _, target in arcs], np.int32
            ),
            output_bounds=lengths_to_offsets([len(ids) for ids in arc_outputs]).astype(
                np.int32
            ),
            outputs=np.fromiter(chain.from_iterable(arc_outputs), np.int32),
        )

    @property
    def n_states(self) -> int:
        """The number of states, including the final state."""
        return int(self.keys[-1] >> 8) + 1 if len(self.keys) else 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up all words in one vectorised traversal, consuming one byte per step.

        Returns ``(is_known, word_indices, ids)``: a mask of the words in the lexicon, and parallel arrays that
        pair each known word's index with its ids. Each word's ids keep their order.
        """
        data, offsets = byte_view(words)
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words))
        positions = offsets[:-1]
        states = np.full(len(words), self.n_states - 1)
        word_indices = [np.empty(0, np.int64)]
        arc_indices = [np.empty(0, np.int64)]
        while len(active):
            in_word = positions < offsets[active + 1]
            labels = np.full(len(active), _END)
            labels[in_word] = data[positions[in_word]]
            arcs, found = search_sorted(self.keys, states << 8 | labels)
            word_indices.append(active[found])
            arc_indices.append(arcs[found])
            is_known[active[found & ~in_word]] = True
            keep = found & in_word
            active = active[keep]
            positions = positions[keep] + 1
            states = self.targets[arcs[keep]].astype(np.int64)

        word_indices = np.concatenate(word_indices)
        arc_indices = np.concatenate(arc_indices)
        n_ids = (
            self.output_bounds[arc_indices + 1] - self.output_bounds[arc_indices]
        ) * is_known[word_indices]
        arc_outputs = pa.ListArray.from_arrays(self.output_bounds, self.outputs).take(
            arc_indices[n_ids > 0]
        )
        return (
            is_known,
            np.repeat(word_indices, n_ids),
            arc_outputs.flatten().to_numpy(),
        )
