import sys
from functools import cache

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wattgale.llm.tokenizing import TokenizerFile, resolve_tokenizer_path
from wattgale.llm.word_cache import TRAILING_PUNCTUATION, WordCache

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
WHITESPACE_CHARS = [char for char in map(chr, range(sys.maxunicode)) if char.isspace()]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"   aZé7'sΣ\0日\N{COMBINING ACUTE ACCENT}",
    *TRAILING_PUNCTUATION,
    "<|endoftext|>",
    "word" * 6,
    "\0" * 24,
]


@cache
def library_and_cache(name: str):
    """Return the reference encoder and a WordCache over it, limited to 16 slots to force frequent evictions."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode, WordCache(encode, slot_bits=4)


@settings(max_examples=1000, deadline=None)
@given(
    st.sampled_from(TOKENIZER_FILES),
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=5
    ),
)
def test_word_splitting_and_caching_preserve_token_ids(name, texts):
    encode, word_cache = library_and_cache(name)
    assert word_cache(pa.array(["skipped", *texts])[1:]).to_pylist() == [
        encode(text) for text in texts
    ]


def test_repeated_words_are_encoded_once():
    encode_calls = []
    word_cache = WordCache(
        lambda piece: encode_calls.append(piece) or [len(piece)], slot_bits=16
    )
    assert word_cache(pa.array(["to be, to be."])).to_pylist() == [[2, 3, 1, 3, 3, 1]]
    assert word_cache(pa.array(["to go, to be"])).to_pylist() == [[2, 3, 1, 3, 3]]
    assert encode_calls == ["to", " be", ",", " to", ".", " go"]


def test_word_splitting_is_enabled_only_for_supported_tokenizers():
    files = [
        TokenizerFile(resolve_tokenizer_path(name))
        for name in (*TOKENIZER_FILES, "piece_bpe_32k.model")
    ]
    assert [(file.is_wordwise, file.drops_spaces) for file in files] == [
        (True, True),
        (True, False),
        (False, False),
    ]
