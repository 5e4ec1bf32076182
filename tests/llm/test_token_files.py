"""Token files against direct encoding. The texts and the vocabulary are made up for the test."""

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from anlage.llm import token_files

END = 7


def _tokenizer():
    """Bytes with word ends, and one longer word."""
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = [*letters, *(x + "</w>" for x in letters), "th", "the</w>"]
    model = models.BPE({x: k for k, x in enumerate(vocabulary)}, [("t", "h"), ("th", "e</w>")], end_of_word_suffix="</w>")
    tokenizer = Tokenizer(model)
    tokenizer.normalizer = normalizers.Lowercase()
    split = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(split)
    return tokenizer


def test_files_hold_every_document_in_order(spark, workdir):
    tokenizer = _tokenizer()
    rows = [(9, "The äpfel, THEİR the\tend"), (3, None), (3, ""), (5, " \n"), (None, "the"), (None, None), (4, "the"), (4, "the")]
    rows += [(100 + k, f"w{k} the \U0001f600{k % 7}") for k in range(1500)] + [(50, "the long " * 40_000)]
    path = f"{workdir}/tokens"
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string")
    token_files.write_token_files(docs, path, tokenizer.to_str(), END)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, END] for _, t in rows]
    assert [r["doc_id"] for r in found] == [i for i, _ in rows]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in found] == want
    assert [r["start"] for r in found] == np.cumsum([0, *map(len, want[:-1])]).tolist()
    assert [r["n_tokens"] for r in found] == [len(x) for x in want]


def test_no_documents(spark, workdir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{workdir}/tokens", _tokenizer().to_str(), END)
    assert token_files.read_token_files(spark, f"{workdir}/tokens").count() == 0
