"""Exact token counts with a shortcut for words that are one token.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with its
leading space, a number, a run of punctuation) and merges each on its own. Most
of that work can be skipped: ``whole_tokens`` proves once, on the driver, which
vocabulary strings encode alone as a single token. A pre-token found there counts
as one; only the rest go through the tokenizer's merges, each distinct one once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Letters and numbers up to U+024F, as the split pattern classes them.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
NUMBERS = "0-9²³¹¼½¾"
PRE_TOKENS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+"
)
# Characters for which PRE_TOKENS may differ from the tokenizer's own splitting.
UNUSUAL = re.compile(r"[\x1c-\x1f\u0250-\u200f\u2028-\u202f\u205f-\u20ab\u20ad-\U0010ffff]")
REMEMBERED = 500_000


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that encode alone as exactly their own token."""
    tokenizer = Tokenizer.from_str(definition)
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(
        s for i, s, e in zip(ids, strings, encoded) if e.ids == [i] and PRE_TOKENS.fullmatch(s)
    )


def token_counter(definition: str, whole: frozenset[str]) -> Callable[[str | None], int]:
    """A function that counts the tokens of one text.

    NULL and empty texts have none. Special strings inside a text count as the
    tokenizer treats them by default; texts holding one, or characters outside
    the Latin range and common punctuation, are encoded whole by the tokenizer.
    """
    tokenizer = Tokenizer.from_str(definition)
    added = [t["content"] for t in json.loads(definition)["added_tokens"]]
    special = re.compile("|".join(map(re.escape, added))) if added else None
    known = dict.fromkeys(whole, 1)

    def count(text: str | None) -> int:
        if not text:
            return 0
        if UNUSUAL.search(text) or (special and special.search(text)):
            return len(tokenizer.encode(text, add_special_tokens=False))
        pieces = PRE_TOKENS.findall(text)
        rest = list({p for p in pieces if p not in known})
        if rest:
            if len(known) > len(whole) + REMEMBERED:
                known.clear()
                known.update(dict.fromkeys(whole, 1))
                rest = list({p for p in pieces if p not in known})
            merged = tokenizer.encode_batch_fast(rest, add_special_tokens=False)
            known.update(zip(rest, map(len, merged)))
        return sum(map(known.__getitem__, pieces))

    return count


def token_count(spark: SparkSession, text: str, tokenizer_file: str) -> Column:
    """The number of tokens of column ``text`` under a byte-level BPE ``tokenizer_file``.

    The file (a few MB at most, as large as its vocabulary) is read on the driver
    and broadcast, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = spark.sparkContext.broadcast((definition, whole_tokens(definition)))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        count = token_counter(*shared.value)
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return counted(F.col(text))
