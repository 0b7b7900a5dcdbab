"""Pack small integer records into packets, one Spark row per sender and receiver.

Shuffling each record as its own row would cost several times its size, and more time than all the
computation on it. A packet stores its values' bit `widths`, which compress well, separately from
their `digits` (the bits after the leading 1), which would barely compress.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strongroom.llm.words import as_numpy, prefix_sums

PACKET_SCHEMA = (
    "kind bigint, origin bigint, address bigint, widths binary, digits binary"
)

# Set on a value's bit width when the value is encoded as a quotient.
_QUOTIENT_FLAG = np.uint8(128)


@dataclass(frozen=True)
class RecordCodec:
    """Codec for one `kind` of record with `fields` integers. `rising` delta-encodes the first.

    If a value modulo `modulus` equals its address, only the quotient is stored.
    """

    kind: int
    fields: int
    rising: bool = False
    modulus: int | None = None

    def pack(
        self, origin: int, addresses: np.ndarray, fields: Sequence[np.ndarray]
    ) -> pa.Table:
        """Encode records as one packet per address, preserving their order within each packet."""
        downcast_addresses = addresses.astype(
            np.min_scalar_type(addresses.max(initial=0))
        )
        order = np.argsort(downcast_addresses, kind="stable")
        addresses = downcast_addresses.take(order).astype(np.int64)
        starts = np.flatnonzero(np.diff(addresses, prepend=-1))
        bounds = np.append(starts, len(order))
        sorted_fields = [
            field.take(order).astype(np.uint64, copy=False) for field in fields
        ]
        widths = np.zeros((self.fields, len(order)), np.uint8)
        for i, (values, width) in enumerate(zip(sorted_fields, widths, strict=True)):
            if self.rising and i == 0:
                previous = np.roll(values, 1)
                previous[starts] = 0
                values -= previous
            elif self.modulus:
                quotients = values // self.modulus
                use_quotient = values - quotients * self.modulus == addresses.view(
                    np.uint64
                )
                values -= (values - quotients) * use_quotient
                width += use_quotient * _QUOTIENT_FLAG
            width += _bit_lengths(values)

        lengths = _digit_counts(widths)
        bit_offsets = _bit_offsets(lengths, bounds)
        byte_offsets = bit_offsets[bounds] >> 3
        bit_offsets = bit_offsets[:-1]
        digits = np.zeros(byte_offsets[-1] // 8 + 2, "<u8")
        for values, length in zip(sorted_fields, lengths):
            values &= ~(np.uint64(1) << length)
            word_indices = bit_offsets >> 6
            shifts = bit_offsets.astype(np.uint8) & 63
            np.add.at(digits, word_indices, values << shifts)
            np.add.at(digits[1:], word_indices, values >> 64 - shifts)
            bit_offsets += length
        compressed = [
            _compress(widths[:, start:end]) for start, end in pairwise(bounds)
        ]
        return pa.table(
            {
                "kind": np.full(len(starts), self.kind, np.int64),
                "origin": np.full(len(starts), origin, np.int64),
                "address": addresses[starts],
                "widths": pa.array(compressed, pa.binary()),
                "digits": _cut(digits, byte_offsets),
            }
        )

    def among(self, packets: pa.Table) -> pa.Table:
        """Filter `packets` to this codec's record kind."""
        return packets.filter(pc.equal(packets["kind"], self.kind))

    def unpack(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode records of this kind into their origins (ascending) and one array per field."""
        matching = self.among(packets).sort_by("origin")
        blocks = [
            _decompress(blob).reshape(self.fields, -1)
            for blob in as_numpy(matching["widths"])
        ]
        sizes = np.array([block.shape[1] for block in blocks], np.int64)
        widths = np.hstack([np.empty((self.fields, 0), np.uint8), *blocks])
        lengths = _digit_counts(widths)
        bounds = prefix_sums(sizes)
        bit_offsets = _bit_offsets(lengths, bounds)[:-1]
        buffer = b"".join([*as_numpy(matching["digits"]), bytes(16)])
        digits = np.frombuffer(buffer, "<u8", len(buffer) // 8)

        fields = np.empty(widths.shape, np.uint64)
        for i, (values, width, length) in enumerate(zip(fields, widths, lengths)):
            word_indices = bit_offsets >> 6
            shifts = bit_offsets.astype(np.uint8) & 63
            np.right_shift(digits.take(word_indices), shifts, out=values)
            values |= digits[1:].take(word_indices) << 64 - shifts
            values &= (np.uint64(1) << length) - 1
            values |= np.uint64(1) << (width & ~_QUOTIENT_FLAG) - 1
            bit_offsets += length
            if self.rising and i == 0:
                totals = prefix_sums(values.view(np.int64))
                values[:] = totals[1:] - np.repeat(totals[bounds[:-1]], sizes)
            elif self.modulus:
                addresses = np.repeat(
                    matching["address"].to_numpy().view(np.uint64), sizes
                )
                values += (values * (self.modulus - 1) + addresses) * (
                    width >= _QUOTIENT_FLAG
                )
        return np.repeat(matching["origin"].to_numpy(), sizes), fields


def filter_by_address(packets: pa.Table, address: int) -> pa.Table:
    """Return the packets sent to `address`."""
    return packets.filter(pc.equal(packets["address"], address))


def group_by_address(packets: pa.Table) -> Iterator[pa.Table]:
    """Yield one table of packets per distinct address."""
    return (
        filter_by_address(packets, address)
        for address in packets["address"].unique().to_pylist()
    )


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    # Clear the bit after the leading 1 so the float cast cannot round up to the next power of two.
    exponents = (values & ~(values >> 1)).astype(np.float32).view(np.uint32) >> 23
    return np.maximum(exponents.astype(np.uint8), 126) - 126


def _digit_counts(widths: np.ndarray) -> np.ndarray:
    return np.maximum(widths & ~_QUOTIENT_FLAG, 1) - 1


def _bit_offsets(lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the bit offset of each record's digits, plus the end. Packets are byte-aligned."""
    record_bits = lengths.sum(axis=0, dtype=np.uint16).astype(np.int64)
    record_bits[bounds[1:] - 1] += -np.add.reduceat(record_bits, bounds[:-1]) % 8
    return prefix_sums(record_bits)


def _compress(widths: np.ndarray) -> bytes:
    """Compress each field's widths as a separate block so that it gets its own Huffman table."""
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS, strategy=zlib.Z_HUFFMAN_ONLY)
    blocks = [
        compressor.compress(field) + compressor.flush(zlib.Z_BLOCK) for field in widths
    ]
    return b"".join([*blocks, compressor.flush()])


def _decompress(widths: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(widths, -zlib.MAX_WBITS), np.uint8)


def _cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
