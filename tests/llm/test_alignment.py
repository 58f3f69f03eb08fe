"""Tokenizer alignment against all pairs of byte ranges, with ids from the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from factorkit.llm import alignment, queries
from factorkit.llm.alignment_kernel import gallop

#: Texts made up for the tests: white space, special strings, several scripts, and characters that a tokenizer rewrites.
TEXTS = [None, "", " ", "a", "The cat's  hat\n\n", "<s> and <|endoftext|>", "日本語のテキスト🙂", "Größe ▁ x", "\x00y", "1234567 ...", "The cat's  hat\n\n"]


def test_galloping_search_counts_smaller_ends():
    rng = np.random.default_rng(0)
    for _ in range(500):
        last = rng.integers(1, 900)
        a, b = (np.unique(np.append(rng.integers(1, last + 1, rng.integers(0, last + 1)), last)) for _ in range(2))
        assert (gallop(a, b) == np.searchsorted(b, a)).all()


@pytest.fixture(scope="module")
def plain():
    """Groups and links of one text, by comparing every token of one side with every token of the other."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # The byte of each character that stands for one: printable ones stand for themselves.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(c): c for c in own} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in own)}

    def spans(tokens):
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        return list(zip([0, *ends], ends, strict=False))

    def run(text):
        whole = b" " + (text or "").encode()
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            return [], [], "", []
        spans_a, spans_b = spans(bytes_a), spans(bytes_b)
        links = [(i, j) for i, (s, e) in zip(ids_a, spans_a, strict=True) for j, (u, v) in zip(ids_b, spans_b, strict=True) if s < v and u < e]
        groups, start = [], 0
        for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
            sides = ([str(i) for i, (s, e) in zip(ids, own, strict=True) if start <= s and e <= end] for ids, own in ((ids_a, spans_a), (ids_b, spans_b)))
            groups.append("|".join(map(",".join, sides)))
            start = end
        return ids_a, ids_b, ";".join(groups), links

    return run


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 20, 0])
def test_query_equals_a_plain_computation(spark, tmp_path, monkeypatch, plain, common):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice("ab cé,.  \n'll12日") for _ in range(rng.randint(1, 80))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(alignment.weigh, "__defaults__", (common,))
    found = {i: plain(t) for i, t in enumerate(texts)}
    held = Counter(pair for *_, links in found.values() for pair in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    rows = queries.align_tokenizers(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids_a, ids_b, groups, links = found[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(ids_a), len(ids_b), groups.count("|"), len(links))
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert r.count_sum == sum(held[x] for x in links) and r.n_best == sum(held[x] == most[x[0]] for x in links)


def test_very_long_texts_empty_tables_and_clashing_columns(spark):
    files = [queries.tokenizer_file(f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    rows = spark.createDataFrame([("word " * 300_000, "x"), ("a" + " " * 1_100_000 + "b", "y")], "text string, pairs string")
    done = alignment.weigh(alignment.align(rows, *files)).collect()
    assert [r.n_a > 0 and r.n_links == r.n_a + r.n_b - r.n_groups for r in done] == [True, True]
    assert alignment.weigh(alignment.align(rows.limit(0), *files)).count() == 0
