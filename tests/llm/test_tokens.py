import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamlens.llm import packing
from streamlens.llm.token_counts import count_tokens
from tests.llm.rows import ODD_TEXTS, documents, sentence


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_those_of_whole_texts(spark, name):
    path, whole = tokenizer(name)
    found = {r.doc_id: r for r in count_tokens(documents(spark, ODD_TEXTS), path).collect()}
    assert len(found) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert found[i].n_tokens == len(whole.encode(text or "", add_special_tokens=False).ids), text and text[:40]
        assert found[i].n_bytes == len((text or "").encode())


def test_packed_pieces_hold_all_ids_without_gaps(spark):
    path, whole = tokenizer("byte_bpe_50k.json")
    texts = ODD_TEXTS + [sentence(i, 10 + 37 * i % 900) for i in range(150)]
    pieces = packing.pack_documents(documents(spark, texts), path, capacity=512).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and list(own.piece) == list(range(len(own)))
        assert (own.length[1:] == 512).all() and len(own) == -(-len(ids) // 512)
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 512
    assert pieces.sequence_id.nunique() == packing.fewest_bins(pieces.length.to_numpy(), 512)


def test_exchanges_empty_a_bin_that_best_fit_leaves():
    # 6+6, 5+5 and 4+4 of 12 in a poor start; 6+6, 4+4+... fit in fewer bins.
    lengths, start = np.array([6, 5, 4, 6, 5, 4, 2]), np.array([0, 0, 1, 1, 2, 2, 3])
    bins = packing.empty_bins(lengths, start, 12)
    assert np.bincount(bins, weights=lengths).max() <= 12
    assert len(set(bins)) == 3 == packing.fewest_bins(lengths, 12)


def test_exchanges_beat_best_fit_on_exact_triples():
    """Lengths made to fill 600 bins of three, which best fit tears apart."""
    pick, lengths = np.random.default_rng(0), []
    while len(lengths) < 1800:
        a, b = pick.integers(513, 1024, 2)
        if 512 < 2048 - a - b < 1024:
            lengths += [a, b, 2048 - a - b]
    lengths = np.array(lengths)
    start = packing.best_fit(lengths, 2048)
    bins = packing.empty_bins(lengths, start, 2048)
    assert np.bincount(bins, weights=lengths).max() <= 2048
    assert len(set(bins)) < len(set(start)) - 10


def test_special_tokens_after_line_breaks():
    import pyarrow as pa
    from streamlens.llm.pieces import piece_encoder
    path, whole = tokenizer("byte_bpe_50k.json")
    texts = ["\n\n<|endoftext|>", "a \n\n <|endoftext|>\n\n<b>", "  <x> \n<|endoftext|>"]
    values, codes, first = piece_encoder(path, "ids")(pa.array(texts))
    joined = [b"".join(values[c].as_py() for c in codes[a:b]) for a, b in zip(first[:-1], first[1:])]
    assert [np.frombuffer(x, "<u4").tolist() for x in joined] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_no_documents(spark):
    path, _ = tokenizer("byte_bpe_50k.json")
    assert count_tokens(documents(spark, []), path).count() == 0
    assert packing.pack_documents(documents(spark, []), path).count() == 0
