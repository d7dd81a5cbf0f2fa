import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hireloom.llm import tokenization
from hireloom.llm.arrays import slice_by_weight
from hireloom.llm.tokenization import Vocabulary
from hireloom.llm.words import (
    SPLIT_ON_ASCII_NON_ALPHANUMERIC,
    SPLIT_ON_WHITESPACE,
    hash_words,
)

CHARACTERS = "aBzsS019 \n\t\r.,!='<_\0éÉ×İªΣ한😀\u0301\u0338\u00a0\u0085\u3000\x1c"
FRAGMENTS = [*CHARACTERS, "  ", "'ll", "<|endoftext|>", "long" * 7]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=8,
)


@pytest.mark.parametrize(
    "splitting, word",
    [
        (SPLIT_ON_WHITESPACE, rb"[^\x20\x09-\x0D]+"),
        (SPLIT_ON_ASCII_NON_ALPHANUMERIC, rb"[0-9a-z\x80-\xFF]+"),
    ],
    ids=["white space", "alphanumerics"],
)
@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(splitting, word, texts):
    expected = [re.findall(word, (text or "").encode().lower()) for text in texts]
    hashes, counts = hash_words(
        pa.array(["cut off", *texts], pa.string())[1:], splitting
    )
    words = [token for text_words in expected for token in text_words]
    assert counts.tolist() == list(map(len, expected))
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_chunked_encoding_matches_whole_text_encoding(
    name, special_as_text, monkeypatch
):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 20_000)
    vocabulary = Vocabulary(name, special_as_text)
    reference_tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    reference_tokenizer.encode_special_tokens = special_as_text

    @settings(deadline=None, max_examples=400)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, offsets = vocabulary.encode(pa.array(texts, pa.string()), end_id=2)
        expected = [
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_matches_reference()


def test_falls_back_to_whole_text_encoding_when_chunking_is_unsafe(tmp_path):
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    text = "One line,\nand another."
    ids, _ = Vocabulary(str(path)).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_file(str(path)).encode(text).ids


def test_slice_by_weight_covers_all_items_with_a_soft_limit():
    weights = np.array([3, 0, 4, 50, 1, 1, 9, 2])
    assert [
        weights[batch_slice].tolist() for batch_slice in slice_by_weight(weights, 10)
    ] == [[3, 0, 4, 50], [1, 1, 9], [2]]
    assert list(slice_by_weight(weights[:0], 10)) == []
