"""Packing, token counts and token files against the tokenizer libraries."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from made_up_texts import no_docs, odd_docs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from innsure.llm.packing import balanced_steps, pack_documents, pack_lengths
from innsure.llm.token_counts import count_tokens
from innsure.llm.token_files import PerfectHash, find_documents, read_documents, write_token_files
from innsure.llm.token_ids import TextEncoder

__all__ = ["no_docs", "odd_docs"]
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def expected_ids(docs) -> dict[int, list[int]]:
    library = Tokenizer.from_file(WORD_BPE)
    return {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}


def as_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_pieces_cover_every_id_once_and_leave_no_gaps(odd_docs):
    expected = expected_ids(odd_docs)
    pieces = pack_documents(odd_docs.coalesce(1), WORD_BPE).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 and p.doc_tokens == len(expected[p.doc_id])
        found[p.doc_id].append((p.start, as_ids(p.ids)))
        sequences[p.sequence_id].append(p)
    for doc, ids in expected.items():
        assert [i for _, part in sorted(found[doc]) for i in part] == ids
    short = 0
    for parts in sequences.values():
        end = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= parts[0].window
        short += end < parts[0].window
    assert short <= 1


def test_gaps_of_long_windows_are_filled_with_shorter_pieces():
    windows = list(pack_lengths(sorted([(900, 0, 0), (100, 1, 0), (60, 2, 0), (30, 3, 0)]), [256, 1024]))
    assert windows == [(1024, [(900, 0, 0), (100, 1, 0), (24, 3, 0)]), (256, [(60, 2, 0), (6, 3, 24)])]


def test_steps_have_nearly_equal_cost():
    sequences = [[(n, 0, 0)] for n in range(1, 65)]
    costs = [sum(s[0][0] ** 2 for s in step) for step in balanced_steps(sequences, 16)]
    assert len(costs) == 4 and max(costs) < 1.05 * min(costs)


def test_counts_equal_the_library(odd_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = count_tokens(odd_docs, PIECES).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {k: (len(t.encode()), len(library.encode(t))) for k, t in texts.items()}


def test_stored_ids_are_found_by_key(spark, odd_docs, scratch):
    twice = odd_docs.unionByName(odd_docs.where("doc_id = 5")).unionByName(odd_docs.where("doc_id = 6").withColumn("doc_id", F.lit(None).cast("long")))
    write_token_files(twice, f"{scratch}/store", WORD_BPE, files=3)
    entries = spark.read.parquet(f"{scratch}/store/entries")
    rows = read_documents(spark, f"{scratch}/store", find_documents(spark, f"{scratch}/store", entries.select("key", "copy"))).collect()
    expected = expected_ids(odd_docs)
    assert len(rows) == len(expected) + 2
    assert all(as_ids(r.ids) == expected[6 if r.key is None else r.key] for r in rows)
    assert sorted(r.copy for r in rows if r.key == 5) == [0, 1]
    ordered = sorted((r.file, r.first, -1 if r.key is None else r.key, r.n_ids) for r in rows)
    assert [r[2] for r in ordered] == sorted(r[2] for r in ordered)
    missing = spark.createDataFrame([(12345, 0)], "key long, copy long")
    assert find_documents(spark, f"{scratch}/store", missing).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 30_000])
def test_perfect_hash_has_no_gaps_or_clashes(n):
    high, low = np.random.default_rng(n).integers(0, 2**63, (2, n), dtype=np.uint64)
    assert sorted(PerfectHash.build(high, low).slots(high, low)) == list(range(n))


def test_empty_tables(spark, no_docs, scratch):
    assert pack_documents(no_docs, WORD_BPE).count() == 0
    assert count_tokens(no_docs, PIECES).count() == 0
    write_token_files(no_docs, f"{scratch}/none", WORD_BPE, files=2)
    keys = spark.createDataFrame([(1, 0)], "key long, copy long")
    assert read_documents(spark, f"{scratch}/none", find_documents(spark, f"{scratch}/none", keys)).count() == 0


def test_words_are_spelled_as_the_library_does():
    library, encoder = Tokenizer.from_file(WORD_BPE), TextEncoder(WORD_BPE)
    # Made-up words: ASCII, accented, of every Latin letter that is read by words, and punctuated.
    latin = "".join(chr(c) for c in range(0xC0, 0x250) if chr(c).isalpha())
    for text in ("Word", "WORD word", "Ünïcødé ünïcødé", latin, " ".join(latin), "don't, (stop)!", "don't é's Ab.", "a1b2 x"):
        assert list(np.frombuffer(encoder.ids(text), "<u4")) == library.encode(text, add_special_tokens=False).ids, text
