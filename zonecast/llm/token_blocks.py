"""Binary format of a token corpus. All integers are little-endian, and every record ends with its CRC-32.

The frequency table is the magic ``RANT`` followed by a 32-bit frequency per token id. A token file is a
sequence of blocks. Each block holds whole documents and can be decoded using only the frequency table:

    header       ``RANB``, the table's CRC-32, lane count, steps per checkpoint and document count
                 (32 bits each), then the block's global token offset and token count (64 bits each)
    documents    per document: id and token count (64 bits each), and a byte that is 1 if the id is not null
    checkpoints  see ``rans.checkpoint_dtype``
    words        the rANS-encoded stream
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np

from zonecast.llm.rans import (
    EncodedBlock,
    CorruptTokensError,
    FrequencyTable,
    checkpoint_dtype,
)

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])

_TABLE_MAGIC, _BLOCK_MAGIC = b"RANT", b"RANB"
_HEADER = struct.Struct("<4sIIIQQ")
_CRC_BYTES = 4


class Block(NamedTuple):
    """Consecutive ``documents`` and their encoded token ids (``coded``). ``start`` is the global token offset."""

    start: int
    documents: np.ndarray
    coded: EncodedBlock


def pack_table(table: FrequencyTable) -> bytes:
    """Serialise a frequency table."""
    return _pack_frame(_TABLE_MAGIC, table.frequencies.astype("<u4").tobytes())


def unpack_table(content: bytes) -> FrequencyTable:
    """Validate and deserialise the output of ``pack_table``."""
    return FrequencyTable(np.frombuffer(_unpack_frame(_TABLE_MAGIC, content), "<u4"))


def pack_block(block: Block, packed_table: bytes) -> bytes:
    """Serialise a block, recording the checksum of the frequency table it was encoded with."""
    start, documents, encoded = block
    header = _HEADER.pack(
        packed_table[-_CRC_BYTES:],
        encoded.lanes,
        encoded.steps,
        len(documents),
        start,
        encoded.size,
    )
    return _pack_frame(
        _BLOCK_MAGIC,
        header
        + documents.tobytes()
        + encoded.checkpoints.tobytes()
        + encoded.words.tobytes(),
    )


def unpack_block(content: bytes, packed_table: bytes) -> Block:
    """Validate and deserialise the output of ``pack_block``."""
    body = _unpack_frame(_BLOCK_MAGIC, content)
    table_crc, lanes, steps, n_documents, start, size = _HEADER.unpack_from(body)
    if table_crc != packed_table[-_CRC_BYTES:]:
        raise CorruptTokensError("a block was coded with another frequency table")
    documents = np.frombuffer(body, DOCUMENT_DTYPE, n_documents, _HEADER.size)
    rest = body[_HEADER.size + documents.nbytes :]
    checkpoints = np.frombuffer(
        rest, checkpoint_dtype(lanes), -(-size // (lanes * steps))
    )
    return Block(
        start,
        documents,
        EncodedBlock(
            size, steps, checkpoints, np.frombuffer(rest[checkpoints.nbytes :], "<u4")
        ),
    )


def _pack_frame(magic: bytes, body: bytes) -> bytes:
    return (
        magic
        + body
        + zlib.crc32(body, zlib.crc32(magic)).to_bytes(_CRC_BYTES, "little")
    )


def _unpack_frame(magic: bytes, content: bytes) -> memoryview:
    checksummed = memoryview(content)[:-_CRC_BYTES]
    if not content.startswith(magic) or zlib.crc32(checksummed) != int.from_bytes(
        content[-_CRC_BYTES:], "little"
    ):
        raise CorruptTokensError(
            f"a {magic.decode()} record does not match its checksum"
        )
    return checksummed[len(magic) :]
