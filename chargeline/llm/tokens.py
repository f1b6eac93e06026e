"""Vocabulary files of byte-level BPE tokenizers, loaded once per Python worker."""

from __future__ import annotations

import base64
import io
import os
from functools import lru_cache

import tiktoken

#: How text is split before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their merge ranks, which are also their ids."""
    with io.open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def fast_encoder(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks(path), special_tokens={})
