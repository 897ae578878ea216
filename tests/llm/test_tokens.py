"""Byte-level BPE and packing against the tokenizer libraries, and round trips."""

import json
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from sluice.llm import byte_bpe, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
EDGES = ["", " ", "  a", "a  ", "it's 'sabc 's's 'll've'rex", " \n a\t\tb \r\n", "''s", "a\n\n\nb",
         "\x1c\x1d a", "é ñ中文字 12ab٣  x　 y", "ab" * 300, "İ. İstanbul ΑΣ ß µ", "e ́x", "word. WORD,",
         "<|endoftext|>"]


def mixed_texts(count=3000):
    draw = random.Random(3)
    letters = "  \n\t'srtvelmd1.,!éÉÑßµĸĦİΣª́\xa0\x85\x1f中"
    return EDGES + ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(count)]


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_byte_codec_equals_the_library_and_decodes():
    codec = byte_bpe.codec(byte_bpe.rank_path())
    library = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                                mergeable_ranks={t: r for r, t in codec.tokens.items()})
    for text in mixed_texts():
        ids, ends = codec.encode(text)
        assert unpack(ids) == library.encode_ordinary(text), text
        assert codec.decode(ids, ends) == text.encode()


def test_slices_decode_alone():
    codec = byte_bpe.codec(byte_bpe.rank_path())
    ids, ends = codec.encode("It's 12 o'clock")
    cuts = byte_bpe.slice_starts("It's 12 o'clock").tolist()
    assert cuts == [0, 2, 4, 7, 9, 10]
    assert codec.decode(ids, ends, 1, 3) == b"'s 12"
    assert codec.decode(ids, ends, 6) == b""


def test_word_ids_equal_the_library():
    words = packing.words(packing.tokenizer_path())
    for text in mixed_texts():
        assert unpack(words.ids(text)) == words.full.encode(text, add_special_tokens=False).ids, text


def test_every_token_merges_back_into_itself():
    """The condition under which merging by token rank gives the tokenizer's ids."""
    with open(packing.tokenizer_path()) as file:
        model = json.load(file)["model"]
    rank = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
    for token in random.Random(1).sample(sorted(model["vocab"]), 5000):
        if token.startswith("<|"):
            continue
        stem = token.removesuffix("</w>")
        parts = [*stem[:-1], stem[-1] + token[len(stem):]]
        while len(parts) > 1:
            pairs = [rank.get(p, len(rank)) for p in zip(parts, parts[1:])]
            i = pairs.index(min(pairs))
            assert pairs[i] < len(rank), token
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


def test_encode_and_decode_odd_rows(odd_docs, no_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] for r in rows)
    assert byte_bpe.encode_texts(no_docs).count() == 0


@pytest.mark.parametrize("size", [16, 2048])
def test_packed_documents_are_whole_and_gapless(odd_docs, size):
    words = packing.words(packing.tokenizer_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(odd_docs, size=size).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc in odd_docs.dropDuplicates(["doc_id"]).collect():
        want = [*unpack(words.ids(doc.text or "")), packing.END_ID]
        own = sorted(pieces[doc.doc_id], key=lambda r: r.piece)
        own = own[::2] if doc.doc_id == 5 else own  # the repeated row
        assert [i for r in own for i in unpack(r.ids)] == want
        assert [r.start for r in own] == list(range(0, len(want), size))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= size


def test_placement_wastes_little(no_docs):
    lengths = np.random.default_rng(5).integers(1, 1500, 4000)
    sequence, _, _ = packing.place(lengths, 2048)
    assert sequence.max() + 1 <= 1.02 * -(-lengths.sum() // 2048)
    assert packing.pack_documents(no_docs).count() == 0


def test_later_rounds_repack_unfilled_sequences(spark):
    rows = spark.range(3000).selectExpr("id as piece_key", "1 + id * 7919 % 900 as length")
    placed = packing.place_pieces(rows, 1000, group_pieces=500).join(rows, "piece_key").toPandas()
    filled = placed.groupby("sequence_id")["length"].sum()
    assert len(placed) == 3000 and filled.max() <= 1000
    assert len(filled) <= 1.03 * placed["length"].sum() / 1000


def test_paths_default_to_the_environment():
    assert byte_bpe.rank_path("/x") == "/x/" + byte_bpe.RANK_FILE
    assert packing.tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])
