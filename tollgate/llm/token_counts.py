"""Token counts of whole texts under a byte-level BPE vocabulary.

Most pieces of ordinary text are tokens by themselves. The driver proves once
which vocabulary strings the tokenizer encodes as exactly one token; tasks
split words into pieces, count those strings directly and merge only the
remaining pieces. A worker process remembers the counts of the
words that it has seen.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tollgate.llm.common import Counting, computed, in_parts

#: How byte-level BPE splits a text into pieces that merges never cross.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pieces never reach over a place where a space follows other characters than white space.
WORDS = re.compile(r"(?<=\S)(?= )")
#: Characters of distinct words whose counts a worker process remembers; beyond it, it starts anew.
REMEMBERED = 2**23


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that are one piece and encode alone as one token."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ids = range(tokenizer.get_vocab_size())
    texts = [t for t in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False) if t not in special]
    texts = [t for t in texts if t and PIECES.fullmatch(t) and PIECES.match(t).end() == len(t)]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, encoded, strict=True) if len(e.ids) == 1)


def merge_ranks(definition: str) -> dict[bytes, int]:
    """The tokens that merges build, as bytes, in the order of the merges; single bytes come first.

    Byte-level vocabularies write printable bytes as themselves and number the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes([b]): b for b in range(256)}
    for pair in json.loads(definition)["model"]["merges"]:
        text = "".join(pair.split(" ") if isinstance(pair, str) else pair)
        ranks.setdefault(bytes(byte[c] for c in text), len(ranks))
    return ranks


class TokenCounter:
    """Counts tokens of texts exactly as the tokenizer in ``definition`` (its JSON text) would."""

    def __init__(self, definition: str, whole: frozenset[str]):
        # Its pattern takes all that it is given as one piece.
        self.merging = tiktoken.Encoding("merges", pat_str=r"[\s\S]+", mergeable_ranks=merge_ranks(definition), special_tokens={})
        self.whole = whole
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known: dict[str, int] = {}
        self.room = REMEMBERED

    def _learn(self, words: set[str]) -> None:
        """Count the tokens of new words: pieces that are tokens directly, each other piece by its merges."""
        whole, merge = self.whole, self.merging.encode_ordinary
        for word in words:
            self.known[word] = sum(1 if p in whole else len(merge(p)) for p in PIECES.findall(word))
        self.room -= sum(map(len, words))

    def count(self, texts: list[str]) -> list[int]:
        # A special token's text is one token and ends the piece before it.
        parts = [self.special.split(t) if self.special else [t] for t in texts]
        words = [[w for part in p for w in WORDS.split(part)] for p in parts]
        new = set().union(*words).difference(self.known)
        if self.room <= 0:
            self.known.clear()
            self.room = REMEMBERED
            new = set().union(*words)
        self._learn(new)
        return [len(p) - 1 + sum(map(self.known.__getitem__, w)) for p, w in zip(parts, words, strict=True)]


@lru_cache(maxsize=1)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    """One counter for all tasks of a worker process, so that they share what it remembers."""
    return TokenCounter(definition, whole)


def token_counting(spark: SparkSession, tokenizer_file: str) -> Counting:
    """Counts tokens as the tokenizer file says; see ``count_tokens``.

    The file is read on the driver and sent to tasks with the proven strings; both
    are bounded by the vocabulary's size."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = spark.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def counting():
        counter = _counter(*shared.value)
        return lambda texts: [n for part in in_parts([t or "" for t in texts]) for n in counter.count(part)]

    return counting


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of each row.

    Begin, end and other added tokens are not counted; a special token's text
    inside a text counts as that token. Null texts count as empty."""
    counting = token_counting(docs.sparkSession, tokenizer_file)

    def measuring():
        count = counting()

        def measured(batch: pa.RecordBatch) -> list:
            texts = batch["text"].to_pylist()
            tokens = count(texts)
            return [[len((t or "").encode()) for t in texts], tokens, [n > limit for n in tokens]]

        return measured

    return computed(
        docs.select("doc_id", "text"), ["doc_id"], "n_bytes long, n_tokens long, over_limit boolean", measuring
    )
