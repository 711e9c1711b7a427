"""Byte-level BPE vocabulary: pre-tokenization, word encoding and the bytes of each token ID."""

import json
import os
import sys
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all
from tokenizers import Regex, normalizers

DEFAULT_FILE = "byte_bpe_50k.json"

_WORD_BATCH_SIZE = 10_000
_CODE_POINT_BATCH_SIZE = 0x800


@dataclass(frozen=True)
class Vocabulary:
    """Token IDs of BPE pieces and special tokens. Pieces with lower IDs are merged first."""

    pieces: dict[bytes, int]
    specials: dict[str, int]

    def word_encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Build a function that encodes each word of an array as token IDs. Call inside a task."""
        encoding = tiktoken.Encoding(
            "words", pat_str="(?s).+", mergeable_ranks=self.pieces, special_tokens={}
        )
        special_ids = {token: [token_id] for token, token_id in self.specials.items()}

        def encode(words: pa.Array) -> pa.ListArray:
            ids, offsets = array("i"), array("i", [0])
            for start in range(0, len(words), _WORD_BATCH_SIZE):
                for word in words.slice(start, _WORD_BATCH_SIZE).to_numpy(
                    zero_copy_only=False
                ):
                    ids.fromlist(
                        special_ids.get(word) or encoding.encode_ordinary(word)
                    )
                    offsets.append(len(ids))
            return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

        return encode


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, by default from the ``TOKENIZER_DIR`` directory.

    Executors don't need the file. Raises ``ValueError`` if its IDs can't be reproduced exactly.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    config = json.loads(Path(path).read_text("utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merged_ids = [model["vocab"].get("".join(merge), -1) for merge in merges]
    unsupported = [
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("use_regex") is False,
    ]
    unsupported += config["normalizer"], pre_tokenizer.get("add_prefix_space")
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    unsupported += (
        token[name]
        for token in added_tokens
        for name in ("lstrip", "rstrip", "single_word")
    )
    if any(unsupported) or merged_ids != sorted(set(merged_ids)):
        raise ValueError(
            f"{path} is not a plain byte-level BPE with ids in merge order"
        )

    # The file stores printable bytes as is and maps the rest to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), start=256))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    pieces = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    return Vocabulary(pieces, special_tokens)


def split_words(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Pre-tokenize text into words that BPE merges never cross. Each special token is one word."""
    letter = _unicode_class("L")
    number = _unicode_class("N")
    space = r"\p{IsWhite_Space}"
    longest_first = sorted(vocabulary.specials, key=len, reverse=True)
    special = "|".join(rf"\Q{token}\E" for token in longest_first) or "(?!)"
    patterns = (
        special,
        f" ?{letter}++",
        "'(?:s|t|re|ve|m|ll|d)",
        f" ?{number}++",
        f" ?(?:(?!{special})[^{space}{letter}{number}])++",
        f"{space}+(?={space}|\\z|{special})",
        space,
    )
    return regexp_extract_all(text, lit("|".join(patterns)), 0)


@cache
def _unicode_class(category: str) -> str:
    """Build a Java regex character class for a Unicode general category.

    The class follows the ``tokenizers`` library, which uses a newer Unicode version than Java.
    """
    category_filter = normalizers.Replace(Regex(rf"\P{{{category}}}+"), "")
    # Process in batches, since the library uses about 100 bytes of memory per input character.
    starts = [
        *range(0, 0xD800, _CODE_POINT_BATCH_SIZE),
        *range(0xE000, sys.maxunicode, _CODE_POINT_BATCH_SIZE),
    ]
    batches = (
        np.arange(start, start + _CODE_POINT_BATCH_SIZE, dtype="<u4").tobytes()
        for start in starts
    )
    category_chars = "".join(
        category_filter.normalize_str(batch.decode("utf-32-le")) for batch in batches
    )
    code_points = np.frombuffer(category_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ranges = "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)
    return rf"[\p{{{category}}}[\p{{Cn}}&&[{ranges}]]]"
