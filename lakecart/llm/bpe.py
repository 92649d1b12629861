"""Byte-pair encoding of whole texts with a tokenizer file whose tokens mark the ends of words, and back."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.words import in_small_batches

# Pieces between spaces that a task remembers; beyond this it starts afresh, so memory stays bounded.
_REMEMBERED = 1_000_000

# By the two symbols of a pair (32 bits each): the rank of its merge and the new symbol (32 bits each).
Merges = dict[int, int]

# No character before it can be missing from Python's tables.
_FIRST_UNASSIGNED = "\u0378"


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Join neighbouring symbols, lowest rank first and leftmost among equals, until no merge is left.

    ``merges`` gives the rank and the new symbol of a pair. The symbols are a doubly linked list. Each possible merge
    waits in a queue; one whose pair has changed since then is stale and skipped. So a word of n symbols takes
    n log n steps, however long it is.
    """
    n, get = len(symbols), merges.get
    queue = [(found, i) for i, found in enumerate([get(a << 32 | b) for a, b in zip(symbols, symbols[1:])]) if found is not None]
    heapify(queue)
    after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
    while queue:
        merge, at = heappop(queue)
        right = after[at]
        if right >= n or symbols[at] < 0 or get(symbols[at] << 32 | symbols[right]) != merge:
            continue
        joined = merge & 0xFFFFFFFF
        symbols[at], symbols[right] = joined, -1
        right = after[at] = after[right]
        if right < n:
            before[right] = at
            merge = get(joined << 32 | symbols[right])
            if merge is not None:
                heappush(queue, (merge, at))
        left = before[at]
        if left >= 0:
            merge = get(symbols[left] << 32 | joined)
            if merge is not None:
                heappush(queue, (merge, left))
    return [x for x in symbols if x >= 0]


@lru_cache(maxsize=1)
def _unassigned() -> re.Pattern:
    """Characters that Python's tables don't know: newer ones may be letters or have small forms."""
    runs, last = [], -2
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(chr(code)) == "Cn":
            if code != last + 1:
                runs.append([code, code])
            runs[-1][1] = last = code
    return re.compile("[" + "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in runs) + "]")


class _Known(dict[str, tuple[str, str]]):
    """Ids and tokens by piece of text, found when first asked for."""

    def __init__(self, find: Callable[[str], tuple[str, str]]):
        super().__init__()
        self._find = find

    def __missing__(self, piece: str) -> tuple[str, str]:
        found = self[piece] = self._find(piece)
        return found


class WordEncoder:
    """Ids and tokens of texts by a ``.json`` file of the ``tokenizers`` library.

    The file must have a byte-level BPE model with an ending for words, lower-case texts in NFC, and take words by a
    pattern, dropping what lies between them; any other file is refused.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model, steps = spec["model"], (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        normal = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers") or []]
        if (model["type"] != "BPE" or not model.get("end_of_word_suffix") or spec.get("decoder") or normal != ["NFC", "Replace", "Lowercase"]
                or [x.get("type") for x in steps] != ["Split", "ByteLevel"]):
            raise ValueError("not a tokenizer file of lower-case words with endings")
        self._library = Tokenizer.from_str(definition)
        self._word = regex.compile(steps[0]["pattern"]["Regex"])
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self._token = {i: x for x, i in vocabulary.items()}
        self._merges: Merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocabulary[left] << 32 | vocabulary[right]] = rank << 32 | vocabulary[left + right]
        # Printable bytes stand for themselves in the file, the others are numbered from 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in printable)}
        self._inside = [vocabulary[shown[b]] for b in range(256)]
        self._ending = {vocabulary[x]: vocabulary[x + end] for x in shown.values()}
        # Special tokens are found in the text as it is, before anything else.
        self._special = {x["content"]: x["id"] for x in spec.get("added_tokens") or []}
        self._token |= {i: x for x, i in self._special.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        self._known = _Known(self._piece)

    def _words(self, text: str) -> list[str]:
        if not text.isascii():
            if max(text) >= _FIRST_UNASSIGNED and _unassigned().search(text):
                text = self._library.normalizer.normalize_str(text)
                return [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]
            # A capital sigma becomes the same letter everywhere, also at the end of a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self._word.findall(text.lower())

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word, which is not empty."""
        symbols = [*map(self._inside.__getitem__, word.encode())]
        symbols[-1] = self._ending[symbols[-1]]
        return merge_symbols(symbols, self._merges)

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, put together with spaces, as the vocabulary spells them."""
        return " ".join(map(self._token.__getitem__, ids))

    def _piece(self, piece: str) -> tuple[str, str]:
        words, found = self._words(piece), []
        for word in words:
            known = self._known.get(word)
            if known is None:
                ids = self.word_ids(word)
                known = self._known[word] = " ".join(map(str, ids)), self.decode(ids)
            found.append(known)
        return found[0] if len(found) == 1 else (" ".join([x for x, _ in found]), " ".join([x for _, x in found]))

    def encode(self, text: str) -> tuple[str, str]:
        """The ids of a text as decimal numbers joined by spaces, and what they decode to."""
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        known, found = self._known, []
        for part in self._cut.split(text) if self._cut else [text]:
            # No word reaches over a space or newline, and no character is composed with one.
            if part in self._special:
                found.append((str(self._special[part]), part))
                continue
            pieces = (part.lower() if part.isascii() else part).replace("\n", " ").split(" ")
            found += map(known.__getitem__, pieces)
        return " ".join([x for x, _ in found if x]), " ".join([x for _, x in found if x])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def encode_and_decode(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every whole text and the text that they decode to.

    Returns the key, ``n_tokens``, ``ids`` (decimal numbers joined by one space) and ``decoded``. Null, empty and
    blank texts have no tokens and empty strings. Every row stands for itself: repeated and null keys stay, and
    other columns are not read. The driver reads ``tokenizer_file``, see :class:`WordEncoder`.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = pa.struct([("n_tokens", pa.int64()), ("ids", pa.string()), ("decoded", pa.string())])

    def encode(texts: pa.Array) -> pa.Array:
        rows = [_encoder(definition).encode(x.as_py() or "") for x in texts]
        return pa.array([{"n_tokens": ids.count(" ") + 1 if ids else 0, "ids": ids, "decoded": decoded} for ids, decoded in rows], kind)

    encoded = F.arrow_udf(encode, "n_tokens long, ids string, decoded string")(F.col(text))
    return in_small_batches(documents).select(F.col(key), encoded.alias("_encoded")).select(key, "_encoded.*")
