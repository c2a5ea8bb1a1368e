"""Load tokenizer files and encode texts with the corresponding library."""

import hashlib
import json
import os
import re
from collections.abc import Callable
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wattgale.llm.tasks import WorkerSingleton
from wattgale.llm.word_cache import IDS_TYPE, SLOT_BITS, TRAILING_PUNCTUATION, WordCache

MAX_FILE_BYTES = 2**26

# Tokenizer pipeline steps that never cross a word boundary.
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACE_DROPPING_SPLITTERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


class TokenizerFile:
    """A Hugging Face tokenizers `.json` file or a SentencePiece `.model` file, small enough to broadcast.

    `drops_spaces` means the amount and type of whitespace between words cannot affect the token ids. `is_wordwise`
    means a text can safely be split after any word. Both are false unless the file's pipeline steps are known to
    guarantee them.
    """

    def __init__(self, path: str):
        if os.path.getsize(path) > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        self.content = Path(path).read_bytes()
        self.library = "sentencepiece" if path.endswith(".model") else "tokenizers"
        self.drops_spaces = self.is_wordwise = False
        if self.library == "sentencepiece":
            self.vocabulary_size = SentencePieceProcessor(
                model_proto=self.content
            ).vocab_size()
            return
        self.vocabulary_size = (
            max(Tokenizer.from_buffer(self.content).get_vocab().values()) + 1
        )
        spec = json.loads(self.content)
        pre_tokenizer = next(
            iter(_get_component_steps(spec["pre_tokenizer"], "pretokenizers")), {}
        )
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if all(
            step in _WORDWISE_NORMALISERS
            for step in _get_component_steps(spec["normalizer"], "normalizers")
        ) and not any(
            token["rstrip"]
            or re.search(rf"[\s{TRAILING_PUNCTUATION}]", token["content"])
            for token in spec["added_tokens"]
        ):
            self.drops_spaces = pre_tokenizer in _SPACE_DROPPING_SPLITTERS
            self.is_wordwise = self.drops_spaces or (
                uses_byte_level_regex and not pre_tokenizer["add_prefix_space"]
            )

    def version_digest(self) -> str:
        """Return a digest that changes whenever the file content or the library version changes."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()


def make_batch_encoder(
    encode: Callable[[str], list[int]], is_wordwise: bool, cache_bits: int = SLOT_BITS
) -> Callable[[pa.Array], pa.ListArray]:
    """Wrap a single-text encoder to process Arrow arrays, with per-word caching if the tokenizer allows it."""
    if is_wordwise:
        return WordCache(encode, cache_bits)
    return lambda texts: pa.array(
        [encode(text) for text in texts.to_pylist()], IDS_TYPE
    )


def _build_library_encoder(
    library: str, content: bytes, is_wordwise: bool
) -> Callable[[pa.Array], pa.ListArray]:
    if library == "sentencepiece":
        return make_batch_encoder(
            SentencePieceProcessor(model_proto=content).encode, is_wordwise
        )
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return make_batch_encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids, is_wordwise
    )


def broadcast_library_encoder(
    spark: SparkSession, file: TokenizerFile
) -> WorkerSingleton:
    """Return a per-worker encoder from texts to token ids, without added special tokens, truncation or padding."""
    return WorkerSingleton(
        spark, _build_library_encoder, file.library, file.content, file.is_wordwise
    )
