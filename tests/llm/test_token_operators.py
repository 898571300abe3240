"""Token counts, alignment and fill-in-the-middle against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagloom.llm import alignment, fill_middle, token_counts
from tests.llm.test_corpus_operators import ODD, docs, prose

SPACE = r"\x20\x09-\x0D"
TEXTS = [*ODD, "Don't stop  now, it's 12345 o'clock…  \n\n  ", "漢字 и кириллица 🙂🙂 é́", "a <|endoftext|> b<|endoftext|>", "x <P> y", "▁ x",
         "letters of newer tables: ࢏1 \U000323b0a", "  lead", "trail  ", "a" + " " * 20_000 + "b", "one two", *(prose(i, 60) for i in range(60))]


@pytest.fixture(scope="module")
def tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def cut_plainly(text: str, key: int) -> tuple:
    """The same rearrangement with regular expressions and code points."""
    units = re.findall(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return text, "plain", len(units), None, None
    i, j = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:i], units[i:j], units[j:]))
    form = "spm" if h[3] % 100 < 80 else "psm"
    return (f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"), form, len(units), len(p), len(m)


def test_middles_equal_a_plain_version_and_restore(spark):
    table = docs(spark, TEXTS)
    made = fill_middle.fill_in_middle(table, result="new")
    assert made.columns == [*table.columns, "new"]
    rows = made.withColumn("back", fill_middle.restore(F.col("new.text"), F.col("new.form"))).collect()
    assert len(rows) == len(TEXTS) and {r.new.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r.new) == cut_plainly(r.text or "", r.doc_id)
        assert r.back == (r.text or "")


def test_middles_of_empty_tables_and_null_keys(spark):
    assert fill_middle.fill_in_middle(docs(spark, [])).count() == 0
    table = docs(spark, [prose(3)] * 2).withColumn("doc_id", F.lit(None).cast("bigint"))
    first, second = fill_middle.fill_in_middle(table).collect()
    assert first == second


def test_character_index_both_ways():
    r = random.Random(4)
    for _ in range(50):
        text = "".join(r.choice("ab é漢🙂") for _ in range(r.randrange(30)))
        index = fill_middle.CharacterIndex(fill_middle.np.frombuffer(text.encode(), "u1"))
        for i in range(len(text) + 1):
            assert index.to_bytes(i) == len(text[:i].encode()) and index.to_points(len(text[:i].encode())) == i


def test_counts_equal_the_library(spark, tokenizers):
    library = Tokenizer.from_str(token_counts.read_definition(tokenizers))
    r = random.Random(6)
    texts = [*TEXTS, *("".join(chr(r.choice([r.randrange(32, 127), r.randrange(0xD000), 32])) for _ in range(200)) for _ in range(100))]
    found = token_counts.count_tokens(docs(spark, texts), token_counts.read_definition(tokenizers), result="n").collect()
    assert {x.doc_id: x.n.n_tokens for x in found} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(docs(spark, []), token_counts.read_definition(tokenizers)).count() == 0


def test_every_whole_token_is_one_token_alone(tokenizers):
    definition = token_counts.read_definition(tokenizers)
    whole, library = token_counts.whole_tokens(definition), Tokenizer.from_str(definition)
    assert len(whole) > 40_000
    some = random.Random(1).sample(whole, 3000)
    assert all(len(e.ids) == 1 for t, e in zip(some, library.encode_batch(some)) if len(library.pre_tokenizer.pre_tokenize_str(t)) == 1)


def align_plainly(texts: list[str | None], folder: str) -> dict:
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    alphabet = alignment.byte_level_encoder(alignment.read_files(folder)[0])[1]
    linked, counts = {}, Counter()
    for i, text in enumerate(texts):
        ids = [a.encode(" " + (text or "")).ids, b.encode(text or "")]
        parts = [[alphabet[t] for t in ids[0]], [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
                                                 for p in map(b.id_to_piece, ids[1])]]
        if not text or any(b"".join(p) != b" " + text.encode() for p in parts):
            linked[i] = None
            continue
        spans = []
        for p in parts:
            at = [sum(map(len, p[:k])) for k in range(len(p) + 1)] if len(p) < 500 else list(__import__("itertools").accumulate(map(len, p), initial=0))
            spans.append(list(zip(at, at[1:])))
        pairs, j = [], 0
        for x, (s, e) in enumerate(spans[0]):
            while spans[1][j][1] <= s:
                j += 1
            k = j
            while k < len(spans[1]) and spans[1][k][0] < e:
                pairs.append((ids[0][x], ids[1][k]))
                k += 1
        common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = ";".join("|".join(",".join(str(t) for t, (_, e) in zip(ids[side], spans[side]) if low < e <= high) for side in (0, 1))
                          for low, high in zip([0, *common], common)) if len(common) < 500 else None
        linked[i] = ids, pairs, len(common), groups
        counts.update(set(pairs))
    highest = Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return {i: (0, 0, 0, 0, 0, 0, "") if v is None else (
        len(v[0][0]), len(v[0][1]), v[2], len(v[1]), sum(counts[p] == highest[p[0]] for p in v[1]), sum(counts[p] for p in v[1]),
        v[3] and hashlib.sha256(v[3].encode()).hexdigest()) for i, v in linked.items()}


@pytest.mark.parametrize("size", [4096, 7], ids=["one chunk", "many chunks"])
def test_alignment_equals_a_plain_version(spark, tokenizers, monkeypatch, size):
    monkeypatch.setattr(alignment, "CHUNK_LINKS", size * 1000)
    found = alignment.align_tokens(docs(spark, TEXTS).repartition(3), alignment.read_files(tokenizers)).collect()
    want = align_plainly(TEXTS, tokenizers)
    assert len(found) == len(want)
    for doc_id, *values in found:
        expected = want[doc_id]
        assert tuple(values[:6]) == expected[:6]
        assert expected[6] is None or values[6] == expected[6]
    assert alignment.align_tokens(docs(spark, []), alignment.read_files(tokenizers)).count() == 0


def test_merged_runs_and_their_maxima():
    np = fill_middle.np
    a, b, c = 1 << 32, 2 << 32, 3 << 32
    runs = [([a | 1, a | 2, c | 5], [2, 1, 1]), ([a | 2, b | 7], [1, 4]), ([a | 3], [1])]
    pairs, totals, best = alignment.merge_runs([(np.array(p), np.array(n)) for p, n in runs])
    assert pairs.tolist() == [a | 1, a | 2, a | 3, b | 7, c | 5]
    assert totals.tolist() == [2, 2, 1, 4, 1] and best.tolist() == [True, True, False, True, True]
