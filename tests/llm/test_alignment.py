"""Token alignment against laying all tokens of a text over its bytes. The texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from anlage.llm import alignment

TEXTS = [
    None, "", " ", "one", "two words", "two words", "  two\n\n blanks \t and a tab ", "naïve café \U0001f600\U0001f600 日本語 text", "<|endoftext|> and <s> </s> <unk>",
    "▁ a lower block", "<0x41> is no byte", "no break it's 12,345.67!!", "é combining ​ zero width", "line\r\nfeeds a　b", "x" * 3000, "unbroken,text;" * 400,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(f"{folder}/{name}", "rb") as file:
            found.append(file.read())
    return found


def _expected(texts, a_file, b_file):
    one, two = Tokenizer.from_str(a_file.decode()), SentencePieceProcessor(model_proto=b_file)
    one.encode_special_tokens = True
    alphabet = alignment.Aligner(a_file, b_file).a_bytes
    rows, counts, linked = [], Counter(), []
    for text in texts:
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        pieces = [two.id_to_piece(i) for i in b]
        parts = [[alphabet[i] for i in a], [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            rows.append((0, 0, 0, 0, ""))
            linked.append([])
            continue
        owners = [[i for i, x in enumerate(part) for _ in x] for part in parts]
        pairs = sorted(set(zip(*owners)))
        ends = [{k + 1 for k in range(len(o)) if k + 1 == len(o) or o[k + 1] != o[k]} for o in owners]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(ids[i]) for i in sorted(set(o[start:end]))) for ids, o in zip((a, b), owners)))
            start = end
        linked.append([(a[i], b[j]) for i, j in pairs])
        counts.update(set(linked[-1]))
        rows.append((len(a), len(b), len(groups), len(pairs), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(n, most.get(i, 0))
    return [(*r, sum(counts[p] == most[p[0]] for p in found), sum(counts[p] for p in found)) for r, found in zip(rows, linked)]


def test_alignment_equals_brute_force(spark, files):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    found = alignment.link_support(docs, *files).orderBy("doc_id").collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert [tuple(r[n] for n in names) for r in found] == _expected(TEXTS, *files)


def test_repeated_and_null_ids_and_no_documents(spark, files):
    rows = [(None, "the end"), (None, "the end"), (3, "the end"), (3, "the end")]
    found = alignment.link_support(spark.createDataFrame(rows, "doc_id long, text string"), *files).collect()
    assert len(found) == 4 and {(r["n_a"], r["count_sum"]) for r in found} == {(2, 8)}
    assert alignment.link_support(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_shared_cuts():
    picker = random.Random(5)
    for _ in range(300):
        a, b = (sorted(picker.sample(range(1, 60), picker.randint(0, 40))) for _ in range(2))
        want = [(0, 0)] + [(a.index(x) + 1, b.index(x) + 1) for x in sorted(set(a) & set(b))]
        assert alignment.shared_cuts(a, b) == want
