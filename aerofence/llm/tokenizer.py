"""Loading a tokenizer's rank file inside Python workers, and encoding texts with it."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken

# How texts are cut before byte pairs are merged; it belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# A long run of white space up to its last character, or all of it at the text's end: one piece of the pattern.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"[{_SPACE}]{{1000,}}(?:(?=[{_SPACE}][^{_SPACE}])|\\Z)")


def ranks_path(path: str | None = None, name: str = DEFAULT_RANKS) -> str:
    """``path``, or the rank file ``name`` in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | None = None, name: str = DEFAULT_RANKS) -> bytes:
    """The content of a rank file (under a megabyte), to be sent along with a task's code."""
    with open(ranks_path(path, name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoder for the content of a rank file, built once per Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def encode(ranks: bytes, text: str) -> list[int]:
    """The token ids of ``text``; names of special tokens in it are ordinary text.

    The pattern tries every end of a run of white space and fails on very long runs, so
    those are cut out beforehand and encoded as the one piece that they are.
    """
    encoder = encoding(ranks)
    if len(text) < 1000 or not (runs := list(_LONG_SPACE.finditer(text))):
        return encoder.encode_ordinary(text)
    ids, start = [], 0
    for run in runs:
        ids += encoder.encode_ordinary(text[start:run.start()])
        ids += encoding(ranks, "(?s).+").encode_ordinary(run[0])
        start = run.end()
    return ids + encoder.encode_ordinary(text[start:])
