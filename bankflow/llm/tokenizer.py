"""Byte-level BPE tokens of whole texts, from a public vocabulary's rank file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Strings that stand for one token of their own.
SPECIAL_TOKENS = {"<|endoftext|>": 50_256}
#: The vocabulary's split pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def default_rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=4)
def load_patient_tokenizer(rank_file: str, with_special: bool) -> Tokenizer:
    """The same vocabulary, from the .json file beside the rank file, for texts that the fast encoding can't split."""
    tokenizer = Tokenizer.from_file(os.path.splitext(rank_file)[0] + ".json")
    tokenizer.encode_special_tokens = not with_special
    return tokenizer


def encode(encoding: tiktoken.Encoding, text: str | None, with_special: bool = False) -> np.ndarray:
    """Token ids of a whole text; null counts as empty.

    Strings of special tokens become those tokens `with_special`, and are
    plain text without. A million blanks in a row are too many for the fast
    encoding's split pattern; such texts take a slower way to the same ids.
    """
    allowed = set(SPECIAL_TOKENS) if with_special else set()
    try:
        ids = encoding.encode_to_numpy(text or "", allowed_special=allowed, disallowed_special=())
    except ValueError:
        ids = load_patient_tokenizer(encoding.name, with_special).encode(text, add_special_tokens=False).ids
    return np.asarray(ids, dtype=np.uint32)
