"""Byte-pair encoding of many texts, each distinct piece of text encoded once.

Texts are cut where no token can span: before white space that a visible
character follows, and between an ASCII letter and punctuation. The words of a
corpus repeat, so most pieces have been encoded before. Each task sends only
new pieces to the tokenizer, in batches of about equal bytes.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from streamlens.llm.texts import SPACE, binary_array, process_store, text_buffer

#: First bytes that never begin a white-space or combining character, nor a
#: special token, which keeps white space before it from being split.
VISIBLE = np.zeros(256, dtype=bool)
VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xCC), *range(0xCE, 0xE0)]] = True
VISIBLE[ord("<")] = False
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Punctuation that neither begins a contraction nor stands in a special token.
MARK = np.zeros(256, dtype=bool)
MARK[[ord(c) for c in "!\"#$%&()*+,-./:;=?@[\\]^`{}~"]] = True
#: Bytes of new pieces sent to the tokenizer at once, and pieces remembered.
ENCODE_BYTES = 1 << 20
REMEMBERED = 500_000


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at every safe boundary, and the index of each text's first
    piece, with the number of all pieces. The pieces of a text joined give it."""
    data, offsets = text_buffer(texts)
    starts = np.zeros(len(data) + 1, dtype=bool)
    if len(data):
        starts[:-2] = SPACE[data[:-1]] & VISIBLE[data[1:]]
        ends = offsets[1:][offsets[1:] > 0]
        starts[ends - 1] = False  # what follows is another text
        starts[1:-1] |= LETTER[data[:-1]] & MARK[data[1:]]
    starts[offsets] = True
    cuts = np.flatnonzero(starts)
    return binary_array(data, cuts), np.searchsorted(cuts, offsets)


def piece_encoder(path: str, kind: str) -> Callable[[pa.Array], tuple[pa.Array, np.ndarray, np.ndarray]]:
    """A function from texts to (value of each distinct piece, code of each
    piece, first piece of each text).

    ``kind`` is "ids", for the piece's ids as little-endian 32-bit integers, or
    "lengths", for their number. What was encoded is kept for later tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    store = process_store(f"{kind} {path}")
    if "tokenizer" not in store:
        store["tokenizer"] = Tokenizer.from_file(path)
        store["known"] = {}
    tokenizer = store["tokenizer"]

    def value(ids: list[int]):
        return len(ids) if kind == "lengths" else np.array(ids, "<u4").tobytes()

    def learn(known: dict, new: list[bytes]) -> None:
        batch: list[bytes] = []
        held = 0
        for piece in [*new, None]:
            if piece is None or held > ENCODE_BYTES:
                encoded = tokenizer.encode_batch_fast([x.decode() for x in batch], add_special_tokens=False)
                known.update((x, value(e.ids)) for x, e in zip(batch, encoded))
                batch, held = [], 0
            if piece is not None:
                batch.append(piece)
                held += len(piece)

    def encode(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        pieces, first = cut_pieces(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        known = store["known"]
        if len(known) > REMEMBERED:
            known = store["known"] = {}
        learn(known, [x for x in distinct if x not in known])
        values = [known[x] for x in distinct]
        return (pa.array(values, pa.int64() if kind == "lengths" else pa.large_binary()),
                coded.indices.to_numpy(zero_copy_only=False), first)

    return encode
