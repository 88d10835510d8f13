import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerframe.llm.encoding import TextEncoder, tokenizer_definition
from ledgerframe.llm.packing import PackingPlan, cutting_patterns, pack_documents
from ledgerframe.llm.token_files import read_sequences, read_token_files, write_sequences, write_token_files
from ledgerframe.llm.workspace import shared_folder

ODD_TEXTS = [
    "", None, "a", " lead", "trail ", "two  spaces", "a \n b\t\tc\r\nd", "it's 12,5% (ok)...", "x<|endoftext|> y", "Σας ΟΔΟΣ é é",
    "a\x1cb \x85 c\xa0d", "word, word. WORD! word,,", "\n\n", "🙂 hi🙂", "one two three " * 900,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_equals_the_tokenizer(tokenizer_file, name, monkeypatch):
    monkeypatch.setattr("ledgerframe.llm.encoding.GENERATION", 10)
    plain, encoder = Tokenizer.from_file(tokenizer_file(name)), TextEncoder(tokenizer_definition(name), 1)
    for text in ODD_TEXTS * 2:
        wanted = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(encoder.encode(text), f"<u{encoder.width}").tolist() == wanted, text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_are_cut_only_where_the_tokenizer_starts_anew(tokenizer_file, name):
    # made-up texts: spaces, marks, letters and added tokens in any order
    pieces = [*" \n\t.,!'(<|-×÷İΣςKµ²é5\xa0\u0301\u3000🙂_", "  ", "\r\n", " \n", "Word", "ÀB", "'s", "don't", "中文", "<|endoftext|>", "e", "H"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(pieces, k=draw.choice([1, 2, 4, 9, 30]))) for _ in range(5000)]
    plain, encoder = Tokenizer.from_file(tokenizer_file(name)), TextEncoder(tokenizer_definition(name), 1)
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert np.frombuffer(ids, f"<u{encoder.width}").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1], text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_are_encoded_together_whatever_stands_around_them(name, monkeypatch):
    encoder, alone = TextEncoder(tokenizer_definition(name), 1), []
    direct = encoder._direct
    monkeypatch.setattr(encoder, "_direct", lambda texts: alone.extend(texts) or direct(texts))
    encoder.encode("Alphaz betaz.\nGammaz, (deltaz) élanz!\nBetaz")
    assert not [x for x in alone if any(c.isalpha() for c in x)]


def test_sequences_round_trip_and_random_access(tmp_path):
    ids = np.arange(10_007, dtype=np.uint16)
    path = f"{tmp_path}/ids.arrow"
    write_sequences(path, ids, 16)
    assert (read_sequences(path) == ids).all()
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(1)
        assert batch.schema.field("ids").type == pa.list_(pa.uint16(), 16)
        assert batch["ids"][3].as_py() == list(range((512 + 3) * 16, (512 + 4) * 16))


def test_token_files_hold_every_document_in_order(spark, documents, tokenizer_file):
    rows = [(i, t) for i, t in zip([5, 3, 9, 9, None, *range(20, 30)], ODD_TEXTS, strict=True)]
    index = write_token_files(documents(rows), tokenizer_definition("word_bpe_49k.json"), 1, shared_folder(spark, "test-tokens"), length=32)
    found = read_token_files(index).orderBy("start").collect()
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    wanted = {}
    for doc, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted.setdefault(doc, []).append((len(ids), zlib.crc32(ids)))
    assert len(found) == len(rows)
    start = 0
    for row in found:
        assert row["start"] == start
        wanted[row["doc_id"]].remove((row["n_tokens"], row["ids_crc32"]))
        start += row["n_tokens"]
    assert [r["doc_id"] for r in found if r["doc_id"] is not None] == sorted(d for d, _ in rows if d is not None)


def test_no_documents_make_no_tokens(spark, documents):
    definition = tokenizer_definition("byte_bpe_50k.json")
    assert read_token_files(write_token_files(documents([]), definition, 1, shared_folder(spark, "test-tokens"))).count() == 0
    assert pack_documents(documents([]), definition).count() == 0


def test_patterns_reach_the_best_number_of_sequences():
    # 2 x 60 + 4 x 40 + 100 fills four sequences of 100 without a gap only as 60+40, 60+40, 40+40, 100
    patterns, used = cutting_patterns(np.array([4, 6, 10]), np.array([40.0, 20.0, 10.0]), 10)
    assert used.sum() == pytest.approx(40, abs=0.5)
    assert (np.array([4, 6, 10]) @ patterns <= 10).all()


def test_plan_places_each_tail_once_without_overlap():
    counts = {1: 40, 70: 300, 200: 111, 500: 90, 517: 80, 900: 35, 1023: 4}
    plan, held = PackingPlan(counts, 3, 1024), {}
    for length, n in counts.items():
        for rank in range(n):
            pieces = plan.pieces(length, rank)
            assert sum(p[0] for p in pieces) == length
            for size, sequence, slot in pieces:
                assert sequence >= 3 and slot not in held.setdefault(sequence, {})
                held[sequence][slot] = size
    fill = [sum(x.values()) for x in held.values()]
    assert max(fill) <= 1024 and sum(fill) / (1024 * len(fill)) > 0.97


def test_packing_keeps_every_id(documents, tokenizer_file):
    rows = [(i % 12, t) for i, t in enumerate(ODD_TEXTS * 3)]
    definition = tokenizer_definition("byte_bpe_50k.json")
    pieces = pack_documents(documents(rows), definition, capacity=128).collect()
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        assert len(p["ids"]) == 2 * p["length"]
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 128
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    wanted = sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    assert sum(p["length"] for p in pieces) == wanted
