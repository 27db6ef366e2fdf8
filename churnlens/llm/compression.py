"""How well texts compress with the help of sample texts of a class."""

from __future__ import annotations

import zstandard

PIECE_BYTES = 512
SLICE_CHARS = 256
DICTIONARY_BYTES = 64 << 10


def dictionary(samples, size: int = DICTIONARY_BYTES) -> bytes:
    """Raw dictionary content from text samples, up to `size` bytes."""
    data = bytearray()
    for sample in samples:
        if len(data) >= size:
            break
        data += sample + b"\n"
    return bytes(data[:size])


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor that starts from the given dictionary content."""
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=PIECE_BYTES, dict_size=len(content), min_match=4,
        write_checksum=False, write_content_size=False, write_dict_id=False)
    if len(content) < 8:  # too little for a dictionary
        return zstandard.ZstdCompressor(compression_params=params)
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=params)


def compressed_sizes(data: bytes, compressors) -> list[int]:
    """Bytes of the whole text under each compressor.

    The text is compressed in pieces, each from the dictionary alone, so the
    dictionary counts as much at the end of a long text as at its start.
    """
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    return [sum(len(c.compress(piece)) for piece in pieces) for c in compressors]
