"""Exact token ids of texts for ``tokenizers`` files, faster than one call per text.

Two common kinds of tokenizer allow a shorter way to the same ids:

* Byte-level BPE whose merges are ranked by id runs in ``tiktoken`` with the same vocabulary.
* BPE over words, white space dropped, gives a text the ids of its words in order. Each Python worker keeps
  the ids of words it has met, up to a fixed number, and works out only new ones. ``tiktoken`` runs the merges
  of these too: a zero byte stands for the end of a word.

Every other tokenizer gets each text whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import tiktoken
import tokenizers

CACHED_WORDS = 700_000
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Lower-case words of visible ASCII and accented Latin-1 letters; these are their own normal form.
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
PLAIN_WORD = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")  # without "<", which starts special tokens
WORD_END = "</w>"


def _ids(values) -> bytes:
    return np.asarray(values, "<u4").tobytes()


class WholeText:
    """The tokenizer itself."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self.tokenizer = tokenizer

    def ids(self, text: bytes) -> bytes:
        return _ids(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """Byte-level BPE run by ``tiktoken``, which gives up on very long white space; ``whole`` takes such texts."""

    def __init__(self, vocabulary: dict[str, int], special: dict[str, int], whole: WholeText):
        self.whole = whole
        byte_of = _byte_of()
        ranks = {bytes(byte_of[c] for c in word): i for word, i in vocabulary.items() if word not in special}
        self.encoding = tiktoken.Encoding(
            "vocabulary", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: bytes) -> bytes:
        try:
            return self.encoding.encode_to_numpy(text.decode(), allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # the pattern's stack is full
            return self.whole.ids(text)


class WordLevel(dict):
    """Ids by word, worked out when first met. When full, the oldest half is forgotten, to bound memory."""

    def __init__(self, tokenizer: tokenizers.Tokenizer, vocabulary: dict[str, int], special: set[str]):
        super().__init__()
        self.tokenizer, byte_of, ranks = tokenizer, _byte_of(), {b"\0": len(vocabulary)}
        for token, i in vocabulary.items():
            stem = token.removesuffix(WORD_END)
            symbols = bytes(byte_of[c] for c in stem) if token not in special else b"\0"
            if 0 not in symbols:  # plain words hold no zero byte
                ranks[symbols + b"\0" * (stem != token)] = i
        for byte in range(1, 256):
            ranks.setdefault(bytes([byte]), len(vocabulary) + byte)
        self.merged = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            for old in list(islice(self, CACHED_WORDS // 2)):
                del self[old]
        text = word.decode()
        if PLAIN_WORD.fullmatch(text):
            ids = self.merged.encode_ordinary("\0".join(PLAIN_PIECES.findall(text.lower())) + "\0")
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = self[word] = array("I", ids).tobytes()
        return found

    def ids(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def _ranked_by_id(model: dict, word_end: str = "") -> bool:
    """Whether each merge makes the next id after those of single bytes, as ``tiktoken`` takes for granted."""
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    bytes_ = 512 if word_end else 256  # with a word end, each byte also has an id as the last one of a word
    return model["type"] == "BPE" and (model.get("end_of_word_suffix") or "") == word_end and all(
        model["vocab"].get(a + b) == bytes_ + i for i, (a, b) in enumerate(merges))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WholeText | ByteLevel | WordLevel:
    """The quickest exact way for a tokenizer file; made once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added, before = spec.get("added_tokens", []), spec.get("pre_tokenizer") or {}
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or not t["content"].startswith("<") for t in added):
        return WholeText(tokenizer)
    if (before.get("type"), spec["normalizer"]) == ("ByteLevel", None) and before["use_regex"] \
            and not before["add_prefix_space"] and _ranked_by_id(spec["model"]):
        return ByteLevel(spec["model"]["vocab"], {t["content"]: t["id"] for t in added}, WholeText(tokenizer))
    steps = before.get("pretokenizers") or [{}]
    normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    if normal == ["NFC", "Replace", "Lowercase"] and steps[0].get("pattern") == {"Regex": WORD_PATTERN} \
            and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and _ranked_by_id(spec["model"], WORD_END):
        return WordLevel(tokenizer, spec["model"]["vocab"], {t["content"] for t in added})
    return WholeText(tokenizer)


def version(path: str) -> str:
    """Digest that names a tokenizer's file and its library's version."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + tokenizers.__version__.encode()).hexdigest()
