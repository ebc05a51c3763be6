import base64
import os

import numpy as np
import pytest
import tiktoken
from helpers_llm import ODD_TEXTS, documents, stock_of_texts
from tokenizers import Tokenizer

from mashtun.llm import bpe, token_codes, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ODD_TEXTS + stock_of_texts(2, 40) + ["Über $$$ &&& mixed-UP, words.\n\n  New  para", "a\n b \n\tc", "\n x"]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.ByteTokenizer.from_file(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")


def test_perfect_hash_finds_exactly_its_keys():
    ranks = {str(i).encode(): i for i in range(2000)}
    table = bpe.PerfectHash(ranks)
    assert all(table.get(k) == i for k, i in ranks.items())
    assert None not in table.keys
    assert table.get(b"x") is None and bpe.PerfectHash({}).get(b"") is None


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark, tokenizer):
    with open(f"{FOLDER}/byte_bpe_multi_50k.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, TEXTS, ids="clash", decoded="clash")
    rows = {r.doc_id: r for r in bpe.decode_documents(bpe.encode_documents(docs, tokenizer), tokenizer).collect()}
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == other.encode_ordinary(text or ""), repr(text)[:60]
        assert rows[i].decoded == (text or "").encode()


def test_section_counts_add_up_to_the_whole_encoding(spark):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    docs = documents(spark, TEXTS, section="clash")
    for rule in token_counts.RULES:
        rows = token_counts.count_section_tokens(docs, f"{FOLDER}/byte_bpe_50k.json", rule=rule).collect()
        for i, text in enumerate(TEXTS):
            spans = library.encode(text or "", add_special_tokens=False).offsets
            own = sorted((r.section, r.start, r.end, r.n_tokens) for r in rows if r.doc_id == i)
            assert sum(r[3] for r in own) == len(spans), repr(text)[:60]
            assert own[0][1] == 0 and own[-1][2] == len(text or "")
            if rule == "first":
                assert [r[3] for r in own] == [sum(a <= s < b for s, _ in spans) for _, a, b, _ in own]


def test_rules_for_a_token_over_a_boundary():
    starts, ends, sections = np.array([0, 2, 7]), np.array([2, 7, 9]), np.array([0, 3, 8])
    assert token_counts.allocate(starts, ends, sections, "first").tolist() == [2, 1, 0]
    assert token_counts.allocate(starts, ends, sections, "last").tolist() == [1, 1, 1]
    assert token_counts.allocate(starts, ends, sections, "most").tolist() == [1, 2, 0]


def test_codes_give_back_every_token():
    rng = np.random.default_rng(3)
    for n in (0, 1, 7, 8, 9, 511, 512, 513, 5000):
        ids = (2 ** rng.uniform(0, 32, n)).astype(np.uint32)
        codes = token_codes.TokenCodes(token_codes.pack(ids))
        assert len(codes) == n and codes.slice(0, n).tolist() == ids.tolist()
        for i in rng.integers(0, n, 40) if n else []:
            j = int(rng.integers(i, n + 1))
            assert codes[int(i)] == ids[i]
            assert codes.slice(int(i), j).tolist() == ids[i:j].tolist()


def test_token_files_hold_the_library_ids_in_document_order(spark, scratch_dir):
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    docs = documents(spark, TEXTS, start="clash").orderBy("text").repartition(3)
    token_codes.write_token_files(docs, path, f"{scratch_dir}/tokens", end_id=2)
    rows = sorted(token_codes.read_token_files(spark, f"{scratch_dir}/tokens").collect())
    at = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, repr(text)[:60]
        assert row.start == at
        at += len(ids)
    token_codes.write_token_files(docs.limit(0), path, f"{scratch_dir}/none", end_id=2)
    assert token_codes.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_word_ids_equal_the_library_for_every_character(monkeypatch):
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        words = token_codes.WordIds(file.read())
    # Every character of the first two planes, between letters and between blanks.
    starts = [*range(0, 0xD800, 64), *range(0xE000, 0x20000, 64)]
    texts = ["".join(f"a{chr(c)}b {chr(c)} " for c in range(start, start + 64)) for start in starts]
    for text in [*texts, *(t or "" for t in TEXTS)]:
        known = np.array(words.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert words.encode(text) == known
        assert b"".join(words.encode(c) for c in text[:40]) == b"".join(
            np.array(words.library.encode(c, add_special_tokens=False).ids, "<u4").tobytes() for c in text[:40])
        monkeypatch.setattr(token_codes, "ENCODED_AT_ONCE", 5)
        assert words.encode(text) == known
        monkeypatch.undo()
