"""Token file format: blocks of token IDs, transposed into bit or byte planes that are compressed separately.

The high bits of token IDs vary far less than the low bits, which a compressor can exploit only if they are contiguous.
File layout (all numbers are little-endian):

1. Chunks: one per block of IDs, each with one Zstandard frame per plane, least significant plane first.
2. Chunk index: the offset of every frame and the end offset of the last one, as 64-bit integers.
3. Document index: each document's ID (64 bits), non-null ID flag (8 bits) and token count (64 bits).
4. Trailer: bits per plane, plane count and IDs per block (32 bits each), token and document counts (64 bits each),
   and the magic bytes `PLANES01`.
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from leadsieve.llm.shards import StagedFile

_MAGIC = b"PLANES01"
_TRAILER_FORMAT = "<IIIQQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


@dataclass(frozen=True)
class PlaneLayout:
    """Layout that stores each block of `block_ids` token IDs as `planes` planes of 1 or 8 bits."""

    plane_bits: int
    planes: int
    block_ids: int

    def __post_init__(self):
        if (
            self.plane_bits not in (1, 8)
            or self.plane_bits * self.planes > 32
            or self.block_ids < 1
        ):
            raise ValueError(
                "Planes have 1 or 8 bits, ids at most 32, and a block holds at least one id"
            )

    def transpose(self, token_ids: np.ndarray) -> list[bytes]:
        """Split a block of token IDs into planes."""
        plane_values = (
            (token_ids >> (plane * self.plane_bits)).astype(np.uint8)
            for plane in range(self.planes)
        )
        return [
            (np.packbits(values & 1) if self.plane_bits == 1 else values).tobytes()
            for values in plane_values
        ]

    def restore(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reconstruct a block of `count` token IDs from its planes."""
        token_ids = np.zeros(count, np.uint32)
        for plane, data in enumerate(planes):
            values = np.frombuffer(data, np.uint8)
            values = (
                np.unpackbits(values, count=count) if self.plane_bits == 1 else values
            )
            token_ids |= values.astype(np.uint32) << (plane * self.plane_bits)
        return token_ids


class PlaneWriter:
    """Appends documents to a token file, buffering less than one block of token IDs."""

    def __init__(self, file: StagedFile, layout: PlaneLayout):
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._pending, self._offsets = [], [0]
        self.documents, self.tokens = [], 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append the token IDs of one document."""
        block_size = self._layout.block_ids
        fills_block = self.tokens % block_size + len(token_ids) >= block_size
        self.documents.append((doc_id or 0, doc_id is not None, len(token_ids)))
        self.tokens += len(token_ids)
        self._pending.append(token_ids)
        if fills_block:
            pending = np.concatenate(self._pending)
            *blocks, remainder = np.split(
                pending, range(block_size, len(pending) + 1, block_size)
            )
            for block in blocks:
                self._write_chunk(block)
            self._pending = [remainder]

    def finish(self) -> None:
        """Flush any partial block, then write both indexes and the trailer."""
        if self.tokens % self._layout.block_ids:
            self._write_chunk(np.concatenate(self._pending))
        self._file.write(np.array(self._offsets, _OFFSET_DTYPE).tobytes())
        self._file.write(np.array(self.documents, _DOCUMENT_DTYPE).tobytes())
        layout_fields = (
            self._layout.plane_bits,
            self._layout.planes,
            self._layout.block_ids,
        )
        self._file.write(
            struct.pack(
                _TRAILER_FORMAT,
                *layout_fields,
                self.tokens,
                len(self.documents),
                _MAGIC
            )
        )

    def _write_chunk(self, block: np.ndarray) -> None:
        for plane in self._layout.transpose(block):
            self._file.write(self._compressor.compress(plane))
            self._offsets.append(self._file.size)


class PlaneReader:
    """Random-access token file reader that decompresses only the chunks overlapping the requested range."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER_BYTES
        *layout_fields, self.tokens, num_documents, magic = struct.unpack(
            _TRAILER_FORMAT, file.read_at(_TRAILER_BYTES, trailer_offset)
        )
        if magic != _MAGIC:
            raise OSError("Not a token file")
        self._file = file
        self.layout = PlaneLayout(*layout_fields)
        num_offsets = -(-self.tokens // self.layout.block_ids) * self.layout.planes + 1
        index_bytes = (
            num_offsets * _OFFSET_DTYPE.itemsize
            + num_documents * _DOCUMENT_DTYPE.itemsize
        )
        index_data = file.read_at(index_bytes, trailer_offset - index_bytes)
        self._offsets = np.frombuffer(index_data, _OFFSET_DTYPE, num_offsets).tolist()
        self.documents = np.frombuffer(
            index_data, _DOCUMENT_DTYPE, offset=num_offsets * _OFFSET_DTYPE.itemsize
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token IDs at positions `[start, end)` of this file. `end` must be greater than `start`."""
        first_chunk, offset = divmod(start, self.layout.block_ids)
        chunk_indices = range(first_chunk, (end - 1) // self.layout.block_ids + 1)
        return np.concatenate([self._chunk(index) for index in chunk_indices])[
            offset : offset + end - start
        ]

    def _chunk(self, index: int) -> np.ndarray:
        layout = self.layout
        offsets = self._offsets[index * layout.planes : (index + 1) * layout.planes + 1]
        frames = (
            self._file.read_at(end - start, start)
            for start, end in zip(offsets, offsets[1:])
        )
        count = min(layout.block_ids, self.tokens - index * layout.block_ids)
        return layout.restore([zstandard.decompress(frame) for frame in frames], count)
