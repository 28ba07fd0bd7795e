"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as a flat file that tasks memory-map.

Each arc consumes a byte and emits the ids common to all words passing through it, as early as possible.
Words with the same suffix then have the same remaining output, and share the states for that suffix.
"""

import itertools
import os
from collections.abc import Mapping, Sequence

import numpy as np

from loanloom.llm.arrays import lengths_to_offsets, spans

# UTF-8 never uses this byte, so it can mark the end of a word.
END_OF_WORD = 0xFF


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a lexicon into an FST, serialized as little-endian 64-bit integers.

    The layout is: start state, arc count, arc labels (`256 * state + byte`, ascending), arc target states,
    output offsets, and outputs.
    """
    entries = sorted(
        (word + bytes([END_OF_WORD]), tuple(ids)) for word, ids in lexicon.items()
    )
    states: dict[tuple, int] = {(): 0}

    def build_state(
        group: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        """Return the state id for words sharing a `depth`-byte prefix, deduplicating states with identical arcs."""
        arcs = []
        for byte, members in itertools.groupby(group, lambda entry: entry[0][depth]):
            members = list(members)
            common_ids = (
                os.path.commonprefix([ids for _, ids in members])
                if len(members) > 1
                else members[0][1]
            )
            arcs.append(
                (
                    byte,
                    (
                        0
                        if byte == END_OF_WORD
                        else build_state(members, depth + 1, len(common_ids))
                    ),
                    common_ids[num_emitted:],
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(entries, 0, 0)
    labels = [
        256 * state + byte for arcs, state in states.items() for byte, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = itertools.accumulate(map(len, outputs), initial=0)
    return np.fromiter(
        itertools.chain([start_state, len(labels)], labels, targets, offsets, *outputs),
        "<i8",
    ).tobytes()


class Transducer:
    """A compiled FST, memory-mapped so that all tasks on a node share one copy."""

    def __init__(self, path: str):
        content = np.asarray(np.memmap(path, "<i8", mode="r"))
        self.start, num_arcs = content[:2]
        self.labels, self.targets, self.bounds, self.outputs = np.split(
            content[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    def look_up(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up a batch of words. Return the flattened token ids and the count per word, which is 0 if unknown."""
        terminated = np.insert(data, np.cumsum(lengths), END_OF_WORD)
        starts = lengths_to_offsets(lengths + 1)[:-1]
        matched_arcs = np.full(len(terminated), -1)
        positions = starts
        states = np.full(len(starts), self.start)
        while len(positions) and len(self.labels):
            lookup_keys = 256 * states + terminated[positions]
            arcs = np.minimum(
                np.searchsorted(self.labels, lookup_keys), len(self.labels) - 1
            )
            has_arc = self.labels[arcs] == lookup_keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (terminated[positions] != END_OF_WORD)
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]
        path_lengths = np.where(matched_arcs[starts + lengths] >= 0, lengths + 1, 0)
        arcs = matched_arcs[spans(starts, path_lengths)]
        output_lengths = self.bounds[arcs + 1] - self.bounds[arcs]
        return self.outputs[spans(self.bounds[arcs], output_lengths)], np.diff(
            lengths_to_offsets(output_lengths)[lengths_to_offsets(path_lengths)]
        )
