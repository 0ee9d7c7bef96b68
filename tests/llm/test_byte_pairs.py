"""The streaming encoder against the tokenizers library."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sojourn.llm.byte_pairs import (
    BytePairs,
    byte_symbols,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    sufficient_lookahead,
)

# Made-up texts with control strings, odd white space, combining marks and very long words.
TEXTS = [None, "", " \n\t ", "It's a test, isn't it?  Yes\x1c\x85 42", "<|endoftext|>a<|startoftext|> <|endoftext|",
         "é É İΑΣ 你好 \U0001f600", "ab" * 3000, "=" * 5000 + "-=" * 900, "\r\n x 　 y"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_tokens_and_text_equal_the_library(spark, path):
    theirs, ours = Tokenizer.from_file(path), BytePairs(path)
    draw = random.Random(5)
    vocabulary = [t.replace("</w>", "") for t in theirs.get_vocab() if t.isascii()]
    texts = [*TEXTS, *["".join(draw.choices(vocabulary, k=k)) for k in (3, 40, 2000)]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    one_by_one = decode_tokens(encode_texts(docs, ours), ours).select("doc_id", "token_ids", "decoded_text")
    assert sorted(one_by_one.collect()) == sorted(encode_and_decode(docs, ours).collect())
    for r in one_by_one.collect():
        ids = theirs.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded_text == theirs.decode(ids, skip_special_tokens=False)


def test_byte_level_round_trip():
    pairs = BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = pairs.encoder()
    for text in filter(None, TEXTS):
        assert "".join(pairs.decode(np.array(encode(text)))) == text


def made_up_tokenizer(seed: int) -> dict:
    """A byte-level tokenizer file whose merges join a few letters in random order."""
    draw = random.Random(seed)
    tokens, merges = list("abc"), []
    while len(merges) < 12:
        left, right = draw.choice(tokens), draw.choice(tokens)
        if left + right not in tokens and len(left + right) < 7:
            merges.append([left, right])
            tokens.append(left + right)
    names = [*byte_symbols().values(), *("".join(m) for m in merges)]
    return {"model": {"end_of_word_suffix": None, "merges": merges, "vocab": {t: i for i, t in enumerate(names)}},
            "added_tokens": [], "normalizer": None, "decoder": {"type": "ByteLevel"},
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}}


def test_tokens_leave_the_window_only_when_final(tmp_path):
    draw = random.Random(1)
    for seed in range(60):
        (path := tmp_path / f"{seed}.json").write_text(json.dumps(made_up_tokenizer(seed)))
        pairs = BytePairs(str(path))
        for _ in range(30):
            word = "".join(draw.choices("abc", [4, 2, 1], k=200))
            assert list(pairs.long_word(word)) == pairs.short_word(word)


def test_merges_out_of_order_are_refused():
    with pytest.raises(ValueError):
        sufficient_lookahead([("ab", "c"), ("a", "b")])
