"""Tokenizer files, and texts cut where no token can span the cut.

Vocabulary files are read once on the driver (a few megabytes at most) and
travel with the functions that use them, so executors need no copy. Their
folder is an argument that defaults to the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

#: Split pattern of the byte-level BPE vocabularies: contractions, letters,
#: digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a text that a tokenizer gets at once.
PART_CHARS = 100_000

#: A match of the split pattern can begin, but not continue, at white space
#: that follows another character.
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")


def vocabulary_bytes(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def rank_encoding(ranks: bytes):
    """A tiktoken encoding from the content of a rank file, without special tokens."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "rank_file",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


@lru_cache(maxsize=4)
def json_tokenizer(definition: bytes):
    """A tokenizer from the content of a ``tokenizer.json`` file, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def safe_parts(text: str, part_chars: int = PART_CHARS) -> list[str]:
    """Cut a long text into parts whose tokens are the tokens of the whole.

    Parts have ``part_chars`` characters or more: each ends at the first safe
    cut from there on. A text without one stays whole.
    """
    parts, begin = [], 0
    while len(text) - begin > part_chars and (cut := _SAFE_CUT.search(text, begin + part_chars)):
        parts.append(text[begin : cut.start()])
        begin = cut.start()
    return [*parts, text[begin:]]
