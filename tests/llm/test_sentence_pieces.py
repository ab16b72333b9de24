"""Piece ids, their places in the text and decoding against the SentencePiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from made_up_texts import no_docs, odd_docs
from pyspark.sql import functions as F

from innsure.llm import queries
from innsure.llm.sentence_pieces import SPACE, PieceEncoder, decode_pieces, encode_pieces, message_fields

__all__ = ["no_docs", "odd_docs"]
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
NORMALIZER = 3


def numbers(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_ids_places_and_decoded_text_equal_the_librarys(odd_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    encoded = encode_pieces(odd_docs, PIECES)
    for r in encoded.collect():
        ids, data = numbers(r.ids), texts[r.doc_id].encode()
        assert ids == library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        covered = [data[a:b] for a, b in zip(numbers(r.starts), numbers(r.ends), strict=True)]
        assert b"".join(covered) == data
        for i, part in zip(ids, covered, strict=True):
            if not (library.is_byte(i) or library.is_control(i)):
                assert part.decode().replace(" ", SPACE) in (library.id_to_piece(i), library.id_to_piece(i)[1:])
    for r in decode_pieces(encoded.select("doc_id", "ids"), PIECES).collect():
        assert r.text == library.decode(library.encode(texts[r.doc_id]))
    assert encode_pieces(odd_docs, PIECES, ends=False).where("doc_id < 2").agg(F.sum(F.length("ids"))).first()[0] == 0


def test_rewriting_equals_the_librarys_normaliser(tmp_path):
    """The vocabulary with the compiled character map of another normaliser."""
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    own = b"".join(raw for n, _, raw in message_fields(normalizer.serialized_model_proto()) if n == NORMALIZER)
    with open(PIECES, "rb") as f:
        others = b"".join(raw for n, _, raw in message_fields(f.read()) if n != NORMALIZER)
    path = tmp_path / "mapped.model"
    path.write_bytes(others + own)
    encoder = PieceEncoder(str(path))
    pick = random.Random(1)
    signs = [*"ab  \t\nＨﬁéé½…①ガ가각ά", "é", "ｶﾞ", SPACE, "　", "​", "㌀", "̀", "日本"]
    for _ in range(3000):
        text = "".join(pick.choices(signs, k=pick.randint(0, 9)))
        new, places = encoder.rewritten(text)
        expected, offsets = normalizer.Normalize(text, with_offsets=True)
        bytes_before = np.cumsum([0, *(len(c.encode()) for c in text)])
        first = np.cumsum([0, *(len(c.encode()) for c in new)])[:-1]
        assert new == expected
        assert places[first].tolist() == bytes_before[offsets[: len(new)]].tolist()
        assert numbers(encoder.encode(text)[0]) == encoder.library.encode(text)


def test_no_documents_and_repeated_rows(no_docs, odd_docs):
    assert encode_pieces(no_docs, PIECES).count() == 0
    twice = odd_docs.where("doc_id = 5").union(odd_docs.where("doc_id = 5"))
    a, b = encode_pieces(twice, PIECES).collect()
    assert a == b


def test_model_with_symbols_of_its_user_is_refused(tmp_path):
    """A made-up piece of that type behind those of the vocabulary."""
    piece = b"\x0a\x03abc\x15\x00\x00\x00\x00\x18\x04"
    path = tmp_path / "own.model"
    with open(PIECES, "rb") as f:
        path.write_bytes(f.read() + bytes([0x0A, len(piece)]) + piece)
    with pytest.raises(ValueError, match="defined by its user"):
        PieceEncoder(str(path))


def test_query_digests(spark, sf001):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = {r.doc_id: r for r in queries.decoded_pieces(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    assert len(found) == len(docs)
    for r in docs:
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        own = found[r.doc_id]
        assert (own.n_tokens, own.ids_sha256, own.decoded_sha256) == (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(library.decode(ids).encode()))
