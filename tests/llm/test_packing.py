"""Packed sequences: every id in one place, no padding, ids equal to the reference library's."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mashtun.llm import jobs
from mashtun.llm.packing import Encoder, deal, pack, pack_documents

from helpers_llm import ODD_TEXTS, documents, stock_of_texts


def tokenizer():
    found = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def encoder():
    with open(jobs.tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as file:
        return Encoder(file.read(), 0)


def test_deal_gives_nearly_equal_windows():
    rng = random.Random(5)
    lengths = [rng.randrange(1, 200) for _ in range(400)]
    windows = deal(lengths, 20)
    assert sorted(i for items in windows for i in items) == list(range(400))
    totals = [sum(lengths[i] for i in items) for items in windows]
    assert max(totals) - min(totals) <= 3
    assert deal([], 3) == [[], [], []] and deal([4, 5], 1)[0] and len(deal([7], 4)) == 4


@pytest.mark.parametrize("seed", range(8))
def test_pack_places_every_token_once_without_padding(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 5, 64, rng.randrange(1, 60), rng.randrange(1, 700)]) for _ in range(rng.randrange(0, 90))]
    seen, partial = defaultdict(list), []
    for pieces in pack(lengths, 64):
        size = sum(n for _, _, n in pieces)
        assert 0 < size <= 64 and all(n > 0 for _, _, n in pieces)
        partial += [size] if size < 64 else []
        for doc, start, n in pieces:
            seen[doc] += range(start, start + n)
    assert {d: sorted(s) for d, s in seen.items()} == {d: list(range(n)) for d, n in enumerate(lengths)}
    assert len(set(partial)) == len(partial) and all(size.bit_count() == 1 for size in partial)


def test_ids_equal_the_tokenizers_library(spark):
    # Every character of the basic plane, between letters and between blanks.
    marks = ["".join(f"a{chr(c)}b {chr(c)} " for c in range(start, start + 256)) for start in [*range(0, 0xD800, 256), *range(0xE000, 0x20000, 256)]]
    encode, known = encoder(), tokenizer()
    differ = []
    for text in [t or "" for t in ODD_TEXTS] + stock_of_texts(1, 40) + marks:
        if encode.ids(text).tolist() != [*known.encode(text, add_special_tokens=False).ids, 0]:
            differ.append(text[:20])
    assert not differ


def test_long_texts_are_encoded_in_parts(monkeypatch):
    encode = encoder()
    texts = [t or "" for t in ODD_TEXTS] + stock_of_texts(2, 20)
    whole = [encode.ids(t).tolist() for t in texts]
    monkeypatch.setattr("mashtun.llm.packing.ENCODED_AT_ONCE", 7)
    assert [encode.ids(t).tolist() for t in texts] == whole


def test_packed_documents(spark, scratch_dir):
    texts = ODD_TEXTS + stock_of_texts(4, 300)
    docs = documents(spark, texts, lang="x").selectExpr("*", "1 as start", "2 as ids")
    docs.unionByName(docs.selectExpr("cast(null as long) as doc_id", "text", "lang", "start", "ids")).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = jobs.packed_sequences(spark, scratch_dir).collect()
    known = tokenizer()
    ids = [np.array([*known.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, total in [(pieces[i], len(ids[i])) for i in range(len(texts))] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == total if total is not None else at.bit_count() == 1 and at <= 1024


def test_empty_tables_repeated_rows_and_capacity(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = documents(spark, ["a b c", None])
    assert pack_documents(docs.limit(0), path).count() == 0
    assert sorted(r.doc_id for r in pack_documents(docs.union(docs).coalesce(1), path, capacity=16).groupBy("doc_id", "start").count().collect()) == [0, 1]
    with pytest.raises(ValueError):
        pack_documents(docs, path, capacity=1000)
