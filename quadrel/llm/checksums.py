"""Vectorised CRC-32C checksums for batches of records, with optional TFRecord masking.

A CRC is linear in its input, so records are split into short lanes that are processed in parallel
with table lookups. Each lane's result is then advanced past the remaining lanes of its record.
"""

from collections.abc import Sequence

import numpy as np

from quadrel.llm.batches import lengths_to_offsets, local_indices

# The bit-reversed Castagnoli polynomial and the TFRecord mask constant.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)
# This prefix takes a zeroed register to the standard all-ones initial value, so zero padding before it has no effect.
_INITIAL_BYTES = bytes.fromhex("54641f64")
_LANE_BYTES = 64


class Crc32c:
    """Table-driven CRC-32C. Reuse one instance per task to avoid rebuilding the lookup tables."""

    def __init__(self):
        registers = (
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        )
        for bit in range(1, 8 * _LANE_BYTES + 1):
            registers = (registers >> 1) ^ (registers & 1) * _POLYNOMIAL
            if bit == 32:
                self._past_word = registers
        # Table k advances a register by 2**k lanes of zeros.
        self._past_lanes = [registers]
        for _ in range(32):
            self._past_lanes.append(
                _advance_registers(
                    self._past_lanes[-1], self._past_lanes[-1].ravel()
                ).reshape(4, 256)
            )

    def plain(self, records: Sequence[bytes]) -> np.ndarray:
        """Return the unmasked checksum of each record."""
        padded = [
            bytes(-(len(record) + len(_INITIAL_BYTES)) % _LANE_BYTES)
            + _INITIAL_BYTES
            + record
            for record in records
        ]
        n_lanes = np.array([len(record) // _LANE_BYTES for record in padded], np.int64)
        lanes = np.frombuffer(b"".join(padded), "<u4").reshape(-1, _LANE_BYTES // 4)
        registers = np.zeros(len(lanes), np.uint32)
        for words in lanes.T:
            registers = _advance_registers(self._past_word, registers ^ words)
        offsets = lengths_to_offsets(n_lanes)
        remaining_lanes = np.repeat(n_lanes, n_lanes) - 1 - local_indices(offsets)
        for power in range(int(remaining_lanes.max(initial=0)).bit_length()):
            lane_indices = np.flatnonzero(remaining_lanes >> power & 1)
            registers[lane_indices] = _advance_registers(
                self._past_lanes[power], registers[lane_indices]
            )
        return ~np.bitwise_xor.reduceat(registers, offsets[:-1])

    def masked(self, records: Sequence[bytes]) -> list[int]:
        """Return masked (rotated and offset) checksums, which stay reliable for data with embedded checksums."""
        checksums = self.plain(records)
        return ((checksums >> 15 | checksums << 17) + _MASK_DELTA).tolist()


def _advance_registers(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    octets = registers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    return (
        table[0].take(octets[0])
        ^ table[1].take(octets[1])
        ^ table[2].take(octets[2])
        ^ table[3].take(octets[3])
    )
