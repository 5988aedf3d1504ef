"""Token ids of texts under a byte-level BPE vocabulary given as a ranks file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken
from pyspark.sql import SparkSession

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"

# How the vocabulary's tokenizer cuts a text into pieces before it merges bytes within each.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


class Tokens:
    """Encodes texts on the executors.  The ranks file is read once by the driver and broadcast; it has about 1 MB."""

    def __init__(self, spark: SparkSession, folder: str | None = None, ranks_file: str = RANKS_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], ranks_file), "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())

    def ids(self, text: str) -> list[int]:
        """Token ids of a text; the end-of-text string in a text is that one token."""
        encoding = _encoding(self.ranks.value)
        if END_OF_TEXT in text:
            return encoding.encode(text, allowed_special={END_OF_TEXT})
        return encoding.encode_ordinary(text)
