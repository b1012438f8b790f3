"""Encode and decode length-delimited records in TFRecord format, which many training loaders can split and verify.

    length (8 bytes) | masked checksum of the length (4) | payload | masked checksum of the payload (4)

Integers are little-endian. The checksum is CRC-32C. It is masked because the CRC of data that includes its own
CRC is a constant, which would make a whole-file checksum ineffective.
"""

import struct
from collections.abc import Sequence
from functools import cache

import numpy as np

from trialmart.llm.arrays import counts_to_offsets

# The reflected Castagnoli polynomial, and the constant added when masking.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_BLOCK_BYTES = 64


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


@cache
def _build_zero_shift_tables(power: int) -> np.ndarray:
    """Build lookup tables that advance the low and high halves of a CRC register by `2**power` zero bytes."""
    registers = np.arange(2**16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    if power:
        return _apply_zero_shift(_apply_zero_shift(registers, power - 1), power - 1)
    for _ in range(8):
        registers = (registers >> 1) ^ (registers & 1) * _POLYNOMIAL
    return registers


def _apply_zero_shift(registers: np.ndarray, power: int) -> np.ndarray:
    low_table, high_table = _build_zero_shift_tables(power)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


def _advance_crc(registers: np.ndarray, zero_byte_counts: np.ndarray) -> np.ndarray:
    for power in range(int(zero_byte_counts.max()).bit_length()):
        indices = np.flatnonzero(zero_byte_counts >> power & 1)
        registers[indices] = _apply_zero_shift(registers[indices], power)
    return registers


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message in a non-empty sequence.

    A CRC is linear, so the short blocks of all messages are checksummed in one vectorized pass. Each block's CRC
    is then advanced to the end of its message and combined with XOR.
    """
    lengths = np.fromiter(map(len, messages), np.int64, len(messages))
    padded = (
        part
        for message in messages
        for part in (bytes(_BLOCK_BYTES - len(message) % _BLOCK_BYTES), message)
    )
    blocks = np.frombuffer(b"".join(padded), "<u4").reshape(-1, _BLOCK_BYTES // 4)
    block_crcs = np.zeros(len(blocks), np.uint32)
    for words in blocks.T:
        block_crcs = _apply_zero_shift(block_crcs ^ words, 2)

    block_offsets = counts_to_offsets(lengths // _BLOCK_BYTES + 1)
    remaining_blocks = (
        np.repeat(block_offsets[1:], np.diff(block_offsets))
        - np.arange(len(blocks))
        - 1
    )
    raw_crcs = np.bitwise_xor.reduceat(
        _advance_crc(block_crcs, remaining_blocks * _BLOCK_BYTES), block_offsets[:-1]
    )
    return ~(
        raw_crcs ^ _advance_crc(np.full(len(messages), 0xFFFFFFFF, np.uint32), lengths)
    )


def _compute_masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    crcs = crc32c(messages)
    return list(map(_CHECKSUM.pack, ((crcs >> 15 | crcs << 17) + _MASK_DELTA).tolist()))


def encode_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload in a non-empty sequence as a TFRecord."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                _compute_masked_checksums(lengths),
                payloads,
                _compute_masked_checksums(payloads),
            ),
        )
    )


def decode_records(
    records: Sequence[bytes], locations: Sequence[tuple[str, int]]
) -> list[bytes]:
    """Return each record's payload. A bad length or checksum raises `CorruptRecordError` with the file and offset."""
    payloads = [record[_HEADER_BYTES : -_CHECKSUM.size] for record in records]
    for record, expected, (file, offset) in zip(
        records, encode_records(payloads), locations, strict=True
    ):
        if record != expected:
            raise CorruptRecordError(
                f"the record at byte {offset} of {file} is damaged or cut off"
            )
    return payloads
