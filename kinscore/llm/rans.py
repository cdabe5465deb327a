"""A static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved states (Giesen, 2014).

Token ids are encoded one block at a time, with the id at index ``i`` assigned to lane ``i % num_lanes``. All lanes
advance in lockstep and share one stream of 32-bit words. Every ``STEPS_PER_SEGMENT`` steps, a checkpoint records the
lane states, the stream offset and a checksum of the ids up to the next checkpoint, so that each segment can be decoded
and verified independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import TypedDict
from zlib import crc32

import numpy as np

from kinscore.llm.arrays import lengths_to_offsets
from kinscore.llm.tokens import ID_TYPE

PRECISION_BITS = 20
STEPS_PER_SEGMENT = 512
SEGMENTS_PER_BLOCK = 2

WORD_TYPE = np.dtype("<u4")
STATE_TYPE = np.dtype("<u8")
_STATE_LOWER_BOUND = 2**31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the token ids that were written."""


class Checkpoint(TypedDict):
    first: int
    count: int
    offset: int
    states: bytes
    crc32: int


@dataclass(frozen=True)
class FrequencyTable:
    """Token frequencies quantised to ``2**PRECISION_BITS`` slots. An id costs ``PRECISION_BITS - log2(slots)`` bits."""

    slots: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate one slot to each observed id and distribute the remaining slots in proportion to the counts."""
        remaining_slots = 2**PRECISION_BITS - np.count_nonzero(counts)
        if remaining_slots < 0:
            raise ValueError(f"at most {2**PRECISION_BITS} different ids can be coded")
        extra_slots = np.diff(
            np.rint(lengths_to_offsets(counts) / max(counts.sum(), 1) * remaining_slots)
        )
        return cls((extra_slots + (counts > 0)).astype(np.uint64))

    @cached_property
    def _first_slots(self) -> np.ndarray:
        return np.cumsum(self.slots) - self.slots

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(len(self.slots), dtype=np.min_scalar_type(len(self.slots)))
        return np.repeat(ids, self.slots.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block into a stream and checkpoints. Encoding runs in reverse so that decoding runs forwards."""
        num_lanes = -(-len(ids) // (STEPS_PER_SEGMENT * SEGMENTS_PER_BLOCK))
        states = np.full(num_lanes, _STATE_LOWER_BOUND, STATE_TYPE)
        streams, checkpoints = [], []
        for start in reversed(range(0, len(ids), num_lanes * STEPS_PER_SEGMENT)):
            segment = ids[start : start + num_lanes * STEPS_PER_SEGMENT].astype(ID_TYPE)
            streams.insert(0, self._push(segment, states))
            checkpoints.insert(
                0,
                dict(
                    first=start,
                    count=len(segment),
                    states=states.tobytes(),
                    crc32=crc32(segment),
                ),
            )
        offsets = lengths_to_offsets([len(stream) for stream in streams]).tolist()
        checkpoints_with_offsets = [
            Checkpoint(**checkpoint, offset=offset)
            for checkpoint, offset in zip(checkpoints, offsets)
        ]
        return np.concatenate(streams).tobytes(), checkpoints_with_offsets

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode and verify the token ids of the segment starting at ``checkpoint``."""
        words = np.frombuffer(stream, WORD_TYPE, len(stream) // WORD_TYPE.itemsize)[
            checkpoint["offset"] :
        ]
        states = np.frombuffer(checkpoint["states"], STATE_TYPE)
        ids = np.empty(checkpoint["count"], ID_TYPE)
        for start in range(0, len(ids), len(states)):
            states = states[: len(ids) - start]
            slot = states & (2**PRECISION_BITS - 1)
            ids[start : start + len(states)] = step_ids = self._id_of_slot.take(
                slot.view(np.int64)
            ).astype(np.intp)
            states = (
                self.slots[step_ids] * (states >> PRECISION_BITS)
                + slot
                - self._first_slots[step_ids]
            )
            underflow_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            if len(underflow_lanes) > len(words):
                raise CorruptBlockError("the stream of a block ends too early")
            states[underflow_lanes] = (states[underflow_lanes] << 32) | words[
                : len(underflow_lanes)
            ]
            words = words[len(underflow_lanes) :]
        if crc32(ids) != checkpoint["crc32"]:
            raise CorruptBlockError("the checksum of a block does not match its ids")
        return ids

    def _push(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode ids in reverse, updating ``states`` in place, and return the emitted words in decoding order."""
        freqs = self.slots[ids]
        cum_freqs = self._first_slots[ids]
        if not freqs.all():
            raise ValueError("an id is missing from the frequency table")
        state_limits = freqs << (63 - PRECISION_BITS)
        complement_freqs = 2**PRECISION_BITS - freqs
        words = []
        for start in reversed(range(0, len(ids), len(states))):
            step = slice(start, start + len(states))
            active_states = states[: len(ids) - start]
            overflow_lanes = np.flatnonzero(active_states >= state_limits[step])
            words.append(active_states[overflow_lanes])
            active_states[overflow_lanes] = words[-1] >> 32
            active_states += (
                active_states // freqs[step] * complement_freqs[step] + cum_freqs[step]
            )
        return np.concatenate(words[::-1]).astype(WORD_TYPE)
