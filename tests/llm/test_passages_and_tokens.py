"""Repeated passages against brute force; byte-pair encoding against the tokenizers library."""

import hashlib
import os
import random
import re

import pyarrow as pa
import tokenizers

from tidewater.llm import queries
from tidewater.llm.bpe import codec_functions, round_trip_function
from tidewater.llm.passages import drop_repeats, without_repeats
from tidewater.sources.tables import read_table


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute(rows, window):
    first = {}
    for i, text in rows:
        words = split(text)
        for a in range(len(words) - window + 1):
            key = tuple(words[a:a + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, text in rows:
        words = split(text)
        gone = {a + j for a in range(len(words) - window + 1) if first[tuple(words[a:a + window])] < i for j in range(window)}
        out.append((i, " ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone)))
    return sorted(out)


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(4)
    text = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(n)]
    shared = [text(n) for n in (7, 8, 9, 20, 60)]
    rows = [(i * 37 % 101, " ".join(text(rng.randrange(20)) + rng.choice(shared)[rng.randrange(3):] + text(rng.randrange(9)) + rng.choice(shared)))
            for i in range(60)]
    rows += [(200 + i, rows[3][1].replace(" ", "\n ")) for i in range(5)] + [(300, None), (301, ""), (302, " \n"), (303, "x " * 30000), (304, "x x É")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for window in (8, 50):
        assert sorted(tuple(r) for r in without_repeats(frame, window).collect()) == brute(rows, window)
    assert sorted(tuple(r) for r in without_repeats(frame, 8, most=7, share=20).collect()) == brute(rows, 8)
    assert without_repeats(frame.where("false")).count() == 0


def test_cut_documents_keep_their_columns_and_clean_ones_their_text(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, "a  b " + passage, 3, "x"), (2, passage + " tail", 4, "y"), (3, passage, 5, "z"), (4, "c\n d", 6, None), (5, None, None, None)]
    kept = drop_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept_by string"), window=10)
    assert kept.columns == ["doc_id", "text", "n_chars", "kept_by"]
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], (2, "tail", 4, "y"), rows[3], rows[4]]


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = [None, "", " ", "Hello world's  best\n\n\tcode <|endoftext|>x<|endoftext|>", "naïve É 東京 🙂🙂 don't they'll", "a" * 3000,
             "\x1c\x1d a\x85b c᠎﻿", "x" + " " * 500 + "y", "loweischaft vequance " * 200]
    texts += ["".join(chr(c) for c in range(lo, lo + 1500) if not 0xD800 <= c < 0xE000) for lo in range(0, 0x3500, 1500)]
    texts += ["".join(rng.choice(" aeiounrstlhd'.,0123\n") for _ in range(rng.randrange(400))) for _ in range(150)]
    encode, decode = codec_functions(spark, path)
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", encode("text").alias("ids"))
    for i, ids, text in frame.select("i", "ids", decode("ids")).collect():
        expected = library.encode(texts[i] or "", add_special_tokens=False).ids
        assert ids == expected, texts[i]
        assert text == library.decode(expected, skip_special_tokens=False) == (texts[i] or "")


def test_registered_tokens_of_whole_documents(spark, tables):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for r in read_table(spark, tables, "documents").select("doc_id", "text").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r.doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    found = queries.encoded_documents(spark, tables)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_registered_passages_of_whole_documents(spark, tables):
    rows = [tuple(r) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    found = queries.unrepeated_documents(spark, tables)
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, kept, n, gone in brute(rows, 50)]


def test_tokens_leave_python_in_small_groups(spark):
    texts = pa.array([f"made-up text {i} " * 500 for i in range(600)] + [None, ""])
    coded = round_trip_function(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    groups = list(coded.func(iter([texts])))
    assert max(g.field("decoded").nbytes for g in groups) < 2 << 20
    assert [t for g in groups for t in g.field("decoded").to_pylist()] == [t or "" for t in texts.to_pylist()]
