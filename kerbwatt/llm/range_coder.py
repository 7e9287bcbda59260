"""An adaptive context-mixing range coder for blocks of token ids.

Every block starts from a fresh model, so it can be decoded independently. A block is split into *lanes* of
consecutive ids. Each lane has its own range coder, and all lanes advance in lockstep with a shared model, so each
step is vectorized. Within a block, each id maps to a *symbol*: its 1-based index among the block's distinct ids.

Block layout (little-endian):

    crc32 of the rest (4 bytes) | crc32 of the ids (4) | number of ids (4) | number of distinct ids (4)
    distinct ids, ascending (4 each) | initial code per lane (8 each) | remaining digits in read order (4 each)

Only integer arithmetic is used, so the format is portable across machines.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_TOKENS = 2**20
LANE_TOKENS = 256
HEADER = "<III"
HEADER_END = 4 + struct.calcsize(HEADER)

# Probabilities are scaled by 2**26. Renormalization shifts out digits to keep each range between 2**30 and 2**62.
PRECISION = 26
FULL_RANGE = 2**62
LEAST_RANGE = 2**30
DIGIT_BITS = 32
# The order-0 frequencies and mixing weights are recomputed before each of these steps.
MODEL_UPDATE_STEPS = (0, 1, 2, 4, 8, 16, 32, 64, 128)
# The approximate sum that order-0 frequencies are scaled to, and the hash table size for order-2 contexts.
FREQUENCY_SUM = 2**16
CONTEXT_CELLS = 2**17


def encode_block(ids: np.ndarray) -> bytes:
    """Encode between 1 and ``BLOCK_TOKENS`` token ids as a block."""
    is_present = np.bincount(ids) > 0
    distinct_ids = np.flatnonzero(is_present).astype("<u4")
    symbols = np.ones(_block_shape(len(ids)), np.int32)
    symbols.reshape(-1)[: len(ids)] = is_present.cumsum(dtype=np.int32).take(ids)
    codes, digits = _encode_symbols(
        np.ascontiguousarray(symbols.T),
        ContextMixingModel(len(symbols), len(distinct_ids)),
    )
    header = struct.pack(HEADER, _checksum(ids), len(ids), len(distinct_ids))
    body = b"".join([header, distinct_ids, codes.astype("<i8"), digits.astype("<u4")])
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian uint32 token ids. Raises ``ValueError`` if the block is corrupt."""
    if len(block) < HEADER_END or zlib.crc32(block[4:]) != int.from_bytes(
        block[:4], "little"
    ):
        raise ValueError("a block of token ids does not match its checksum")
    checksum, num_tokens, num_symbols = struct.unpack_from(HEADER, block, 4)
    num_lanes, num_steps = _block_shape(num_tokens)
    distinct_ids = np.frombuffer(block, "<u4", num_symbols, HEADER_END)
    codes = np.frombuffer(block, "<i8", num_lanes, HEADER_END + distinct_ids.nbytes)
    digits = np.frombuffer(
        block, "<u4", offset=HEADER_END + distinct_ids.nbytes + codes.nbytes
    )
    symbols = _decode_symbols(
        codes.astype(np.int64),
        digits,
        num_steps,
        ContextMixingModel(num_lanes, num_symbols),
    )
    ids = np.insert(distinct_ids, 0, 0).take(symbols.T.reshape(-1)[:num_tokens])
    if _checksum(ids) != checksum:
        raise ValueError("a block of token ids does not decode to its checksum")
    return ids


def _block_shape(num_tokens: int) -> tuple[int, int]:
    """Return a block's lane count and lane length. The last lane is padded with symbol 1."""
    return -(num_tokens // -LANE_TOKENS), min(num_tokens, LANE_TOKENS)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class ContextMixingModel:
    """Models each lane's next-symbol distribution as a weighted sum of three predictors.

    Order 2 predicts the symbol that last followed the same two symbols, order 1 the one that last followed the
    same symbol, and order 0 uses the symbol frequencies seen so far. Orders 1 and 2 are weighted by their hit
    rates in the same mixing context (``situation``): which orders have a prediction, and whether they agree.
    """

    SITUATIONS = 8

    def __init__(self, num_lanes: int, num_symbols: int) -> None:
        self.followers = np.zeros(num_symbols + 1, np.int32), np.zeros(
            CONTEXT_CELLS, np.int32
        )
        self.contexts = np.zeros(num_lanes, np.int64), np.zeros(num_lanes, np.int64)
        self.counts = np.zeros(num_symbols + 1, np.int64)
        self.outcomes = np.zeros((self.SITUATIONS, 4), np.int64)

    def predict(self, step: int) -> None:
        """Compute a step's distribution. Intervals are ordered by symbol and sized by their mixed probability."""
        if step in MODEL_UPDATE_STEPS:
            self._update()
        self.counting = step < MODEL_UPDATE_STEPS[-1]
        self.guess1, self.guess2 = (
            table.take(context) for table, context in zip(self.followers, self.contexts)
        )
        self.situation = _bits(
            self.guess1 > 0, self.guess2 > 0, self.guess1 == self.guess2
        )
        self.weight1, self.weight2, self.unit = self.shares.take(self.situation, axis=1)

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol at ``point`` by subtracting the order-1 and order-2 mass, then doing an order-0 lookup."""
        if self.owners is None:
            self.owners = np.arange(len(self.frequency), dtype=np.int32).repeat(
                self.frequency
            )
        in_order = self.guess1 <= self.guess2
        offset1 = (
            point - self.below.take(self.guess1) * self.unit - self.weight2 * ~in_order
        )
        offset2 = (
            point - self.below.take(self.guess2) * self.unit - self.weight1 * in_order
        )
        point = (
            point
            - np.minimum(offset1 * (offset1 > 0), self.weight1)
            - np.minimum(offset2 * (offset2 > 0), self.weight2)
        )
        return self.owners.take(point // self.unit)

    def learn(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with each lane's symbol and return the start and width of its pre-update interval."""
        index = symbol.astype(np.int64)
        hit1 = self.guess1 == symbol
        hit2 = self.guess2 == symbol
        preceding_weight = self.weight1 * (self.guess1 < symbol) + self.weight2 * (
            self.guess2 < symbol
        )
        start = self.below.take(index) * self.unit + preceding_weight
        width = (
            self.frequency.take(index) * self.unit
            + self.weight1 * hit1
            + self.weight2 * hit2
        )

        if self.counting:
            np.add.at(self.counts, index, 1)
            outcomes = np.bincount(
                4 * self.situation + _bits(hit1, hit2), minlength=self.outcomes.size
            )
            self.outcomes += outcomes.reshape(self.outcomes.shape)
        for table, context in zip(self.followers, self.contexts):
            table[context] = symbol
        self.contexts = index, (self.contexts[0] * 40_503 + index) & (CONTEXT_CELLS - 1)
        return start, width

    def _update(self) -> None:
        self.frequency = (
            1 + self.counts * FREQUENCY_SUM // (self.counts.sum() + 1)
        ).astype(np.int32)
        self.below = self.frequency.cumsum(dtype=np.int32) - self.frequency
        # If both predictions hit, credit order 2. At least 1/32 of the probability mass is reserved for order 0.
        hits = np.stack([self.outcomes[:, 1], self.outcomes[:, 2:].sum(axis=1)])
        weights = hits * (31 << PRECISION - 5) // (self.outcomes.sum(axis=1) + 2)
        unit = (2**PRECISION - weights.sum(axis=0)) // self.frequency.sum()
        self.shares = np.vstack([weights, unit]).astype(np.int32)
        self.owners = None


def _bits(*flags: np.ndarray) -> np.ndarray:
    """Pack boolean arrays into bitmasks, with the first flag as the least significant bit."""
    bitmask = flags[0].view(np.uint8)
    for bit, flag in enumerate(flags[1:], 1):
        bitmask = bitmask + flag.view(np.uint8) * 2**bit
    return bitmask


def _encode_symbols(
    symbols: np.ndarray, model: ContextMixingModel
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``symbols`` (one column per lane) and return each lane's initial code and the remaining digits."""
    low = np.zeros(symbols.shape[1], np.int64)
    range_size = np.full(symbols.shape[1], FULL_RANGE)
    shifts = []
    for step, symbol in enumerate(symbols):
        model.predict(step)
        start, width = model.learn(symbol)
        range_size >>= PRECISION
        low += range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < LEAST_RANGE)
        shifts.append((renorm_lanes, low[renorm_lanes]))
        low[renorm_lanes] = 0
        range_size[renorm_lanes] <<= DIGIT_BITS
    # Propagate carries by adding back the lower bounds saved at each shift, in reverse order.
    digits = []
    for renorm_lanes, saved_low in reversed(shifts):
        digits.append(low[renorm_lanes])
        low[renorm_lanes] = (digits[-1] >> DIGIT_BITS) + saved_low
    return low, np.concatenate(digits[::-1]) & (2**DIGIT_BITS - 1)


def _decode_symbols(
    code: np.ndarray, digits: np.ndarray, num_steps: int, model: ContextMixingModel
) -> np.ndarray:
    """Decode the symbols into a matrix with one column per lane."""
    symbols = np.empty((num_steps, len(code)), np.int32)
    range_size = np.full(len(code), FULL_RANGE)
    for step in range(num_steps):
        model.predict(step)
        range_size >>= PRECISION
        symbols[step] = model.symbol_at((code // range_size).astype(np.int32))
        start, width = model.learn(symbols[step])
        code -= range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < LEAST_RANGE)
        code[renorm_lanes], digits = (
            code[renorm_lanes] << DIGIT_BITS | digits[: len(renorm_lanes)],
            digits[len(renorm_lanes) :],
        )
        range_size[renorm_lanes] <<= DIGIT_BITS
    return symbols
