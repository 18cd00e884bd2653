"""Compress arrays of token ids with a context-mixing range coder.

A block is coded on its own: its models start empty, and its checksum tells
whether it was read back whole.  The ids of a block are cut into lanes of equal
length that are coded side by side as NumPy arrays; each lane has its own coder,
but all of them teach the same models:

* order 2 and 1: the id that last followed the two ids or the one id before,
* order 0: how often each id has occurred so far.

The three predictions share the code space by mixing weights, which come from how
often predictions of the same confidence were right; within the share of order 0,
every id has room in proportion to its frequency.

A block holds, as little-endian 32-bit numbers, the size of the vocabulary, the
number of ids, of lanes, and the CRC-32 of the ids; then the length of every lane
and their code words.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES, LANE_IDS = 2048, 512
#: Weights of the three predictions sum to 2**WEIGHT_BITS.
WEIGHT_BITS = 10
_SLOT_BITS = 17  # of a slot in the table of order 2
_WORD, _WORD_END = np.uint64(32), np.uint64(2**32)
_FULL = np.uint64(2**64 - 1)


class _Model:
    """What the ids so far tell about the next id of every lane."""

    def __init__(self, vocabulary: int, lanes: int):
        self.bits = max(vocabulary.bit_length() + 2, 8)  # frequencies of all ids sum to at most 2**bits
        if self.bits + WEIGHT_BITS > 32:
            raise ValueError(f"frequencies of {vocabulary} ids don't fit in {32 - WEIGHT_BITS} bits")
        self.total = np.uint64(self.bits + WEIGHT_BITS)
        self.counts = np.zeros(vocabulary, np.int64)
        self.right = np.ones((3, 32), np.int64)
        self.seen: list[np.ndarray] = []
        self.outcomes: list[np.ndarray] = []
        # Predictions as id * 4 + confidence, the number of times in a row that they were right.
        self.after_one, self.after_two = np.zeros(vocabulary, np.int64), np.zeros(1 << _SLOT_BITS, np.int64)
        self.last = self.slot = np.zeros(lanes, np.int64)
        self.steps = self.due = 0

    def predict(self) -> None:
        """Look up what followed each lane's last ids, and how far to trust it."""
        if self.steps >= self.due:
            self._learn()
        one, two = self.after_one[self.last], self.after_two[self.slot]
        self.first, self.second, self.sure_one, self.sure_two = two >> 2, one >> 2, one & 3, two & 3
        self.trust = (self.sure_two << 3) + (self.sure_one << 1) + (self.first == self.second)
        self.end_first, self.end_second = self.first_ends[self.trust], self.second_ends[self.trust]

    def _learn(self) -> None:
        """Bring frequencies and weights up to date, ever more rarely as they settle."""
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=len(self.counts))
            self.right += np.bincount(np.concatenate(self.outcomes), minlength=96).reshape(3, 32)
            self.seen, self.outcomes = [], []
        scaled = 32 * self.counts + 1
        self.sizes = 1 + scaled * ((1 << self.bits) - len(scaled)) // scaled.sum()
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.owner = None
        first, second = 1 + self.right[1:] * ((1 << WEIGHT_BITS) - 3) // self.right.sum(axis=0)
        self.first_ends, self.second_ends = first << self.bits, first + second << self.bits
        self.rest = (1 << WEIGHT_BITS) - first - second
        self.due = self.steps + 1 + self.steps // 4

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the room of each lane's id begins in the code space, and how large it is.  Learns the ids."""
        is_first = ids == self.first
        is_second = (ids == self.second) > is_first
        weight = self.rest[self.trust]
        begin, size = self.end_second + self.begins[ids] * weight, self.sizes[ids] * weight
        np.copyto(begin, self.end_first, where=is_second)
        np.copyto(size, self.end_second - self.end_first, where=is_second)
        np.copyto(begin, 0, where=is_first)
        np.copyto(size, self.end_first, where=is_first)

        self.seen.append(ids)
        self.outcomes.append(self.trust + 32 * is_first + 64 * is_second)
        new = ids << 2
        self.after_two[self.slot] = new + np.minimum(self.sure_two + 1, 3) * is_first
        self.after_one[self.last] = new + np.minimum(self.sure_one + 1, 3) * (ids == self.second)
        self.slot = (self.last * 0x9E3779B1 + ids * 0x85EBCA77 & 0xFFFFFFFF) >> 32 - _SLOT_BITS
        self.last = ids
        self.steps += 1
        return begin.view(np.uint64), size.view(np.uint64)

    def find(self, at: np.ndarray) -> np.ndarray:
        """The id whose room holds the place ``at``, for every lane."""
        if self.owner is None:
            self.owner = np.zeros(1 << self.bits, np.int64)
            self.owner[: self.sizes.sum()] = np.repeat(np.arange(len(self.sizes)), self.sizes)
        ids = np.where(at < self.end_first, self.first, self.second)
        rest = np.flatnonzero(at >= self.end_second)
        ids[rest] = self.owner[((at - self.end_second)[rest] / self.rest[self.trust[rest]]).astype(np.int64)]
        return ids


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block with all ``ids``, each below ``vocabulary``."""
    ids = np.ascontiguousarray(ids, "<u4")
    lanes = min(LANES, -(-len(ids) // LANE_IDS))
    head = np.array([vocabulary, len(ids), lanes, zlib.crc32(ids)], "<u4").tobytes()
    if not lanes:
        return head
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)

    model = _Model(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, _FULL)
    words, used = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64)
    for row in table:
        model.predict()
        begin, size = model.interval(row)
        unit = span >> model.total
        moved = low + unit * begin
        carry = np.flatnonzero(moved < low)
        place = used[carry] - 1
        while len(carry):
            words[carry, place] += np.uint32(1)
            over = words[carry, place] == 0
            carry, place = carry[over], place[over] - 1
        low, span = moved, unit * size
        short = np.flatnonzero(span < _WORD_END)
        top = low[short]
        words[short, used[short]] = top >> _WORD
        used[short] += 1
        low[short] = top << _WORD
        span[short] <<= _WORD
    every = np.arange(lanes)
    words[every, used], words[every, used + 1] = low >> _WORD, low & (_WORD_END - np.uint64(1))
    used += 2
    return head + used.astype("<u4").tobytes() + words[np.arange(steps + 2) < used[:, None]].astype("<u4").tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block.  Raises ``ValueError`` if they are not those that were written."""
    numbers = np.frombuffer(block, "<u4", len(block) // 4)
    if len(numbers) < 4 or len(numbers) < 4 + numbers[2]:
        raise ValueError("this block is cut short")
    vocabulary, n, lanes, checksum = numbers[:4].tolist()
    ids = np.zeros(0, "<u4")
    if lanes:
        used, words = numbers[4 : 4 + lanes].astype(np.int64), np.append(numbers[4 + lanes :], np.uint32(0)).astype(np.uint64)
        place, last = np.cumsum(used) - used, len(words) - 1
        if used.sum() != last or used.min() < 2:
            raise ValueError("this block is cut short")
        model = _Model(vocabulary, lanes)
        code, span = words[place] << _WORD | words[place + 1], np.full(lanes, _FULL)
        place += 2
        table = np.zeros((-(-n // lanes), lanes), np.uint32)
        end = (np.uint64(1) << model.total) - np.uint64(1)
        for row in table:
            model.predict()
            unit = span >> model.total
            found = model.find(np.minimum(code // unit, end).view(np.int64))
            begin, size = model.interval(found)
            code -= unit * begin
            span = unit * size
            short = np.flatnonzero(span < _WORD_END)
            code[short] = code[short] << _WORD | words[np.minimum(place[short], last)]
            span[short] <<= _WORD
            place[short] += 1
            row[:] = found
        ids = np.ascontiguousarray(table.T).reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids) != checksum or len(ids) != n:
        raise ValueError("the ids of this block don't match its checksum")
    return ids
