"""Token counts and token ids of whole texts, as a tokenizer file of the ``tokenizers`` library gives them."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.llm.words import in_small_batches

# Unicode's White_Space characters, which the byte-level pattern takes as space.
_WHITE = r"\t-\r \x85\xa0  -     　"
# Byte-level BPE never joins bytes across the border between white space and a word, so texts can be cut
# there: a word takes one space before it along, the rest of a run of white space stands alone.
_PRE_TOKEN = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A longer run of white space would overflow the stack of tiktoken's pattern search.
LONGEST_SPACE = 10_000
_LONG_SPACE = re.compile(f"[{_WHITE}]{{{LONGEST_SPACE}}}")

# Pre-tokens that a task remembers; beyond this it starts afresh, so memory stays bounded.
_REMEMBERED = 400_000


class Encoder:
    """Token ids by a tokenizer file.

    A plain byte-level BPE file is run by ``tiktoken``, which gives the same ids several times faster. Texts
    with one of the file's added tokens or a very long run of white space in them, and all texts of other kinds
    of files, go through ``tokenizers``.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        added = [re.escape(x["content"]) for x in spec.get("added_tokens") or []]
        self._added = re.compile("|".join(added)) if added else None
        split = spec.get("pre_tokenizer") or {}
        plain = (spec["model"]["type"] == "BPE" and split.get("type") == "ByteLevel" and not spec.get("normalizer")
                 and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self._fast = by_ranks(spec["model"]["vocab"], {x["content"] for x in spec.get("added_tokens") or []}) if plain else None
        self._counts: dict[str, int] = {}

    def _whole(self, text: str) -> bool:
        return (self._fast is None or bool(self._added and self._added.search(text))
                or len(text) >= LONGEST_SPACE and _LONG_SPACE.search(text) is not None)

    def ids(self, text: str) -> list[int]:
        if self._whole(text):
            return self._library.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)

    def packed_ids(self, text: str) -> np.ndarray:
        """The ids as 32-bit numbers."""
        if self._whole(text):
            return np.array(self.ids(text), "<u4")
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text: the sum over its pre-tokens, each distinct one tokenized once."""
        whole = [self._whole(text) for text in texts]
        parts = [[] if w else _PRE_TOKEN.findall(text) for text, w in zip(texts, whole)]
        if len(self._counts) > _REMEMBERED:
            self._counts.clear()
        for part in set().union(*parts).difference(self._counts):
            self._counts[part] = len(self._fast.encode_ordinary(part))
        return [len(self.ids(text)) if w else sum(map(self._counts.__getitem__, own))
                for text, w, own in zip(texts, whole, parts)]


def by_ranks(vocabulary: dict[str, int], skip: set[str]):
    """The same vocabulary for ``tiktoken``: tokens as bytes, merged in the order of their ids."""
    import tiktoken

    # Printable bytes stand for themselves in the file, the others are numbered from 256.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in skip}
    return tiktoken.Encoding("file", pat_str=_BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _strings(texts: pa.Array, at_a_time: int = 500) -> Iterator[list[str]]:
    for start in range(0, len(texts), at_a_time):
        yield [x or "" for x in texts.slice(start, at_a_time).to_pylist()]


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of a whole text, without added begin and end tokens; 0 for a null text.

    The driver reads ``tokenizer_file``, a ``.json`` file of the ``tokenizers`` library.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([n for some in _strings(texts) for n in _encoder(definition).counts(some)], pa.int64())

    return F.arrow_udf(count, "long")(text)


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 1024, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    return (in_small_batches(documents).select(key, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                             token_count(F.col(text), tokenizer_file).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, key: str = "doc_id",
                 text: str = "text", checksums: bool = False) -> DataFrame:
    """Token ids of every document, cut into pieces of ``capacity`` where a document is longer.

    A document is its ids and then ``end_id``; a null text has ``end_id`` alone. All pieces but the first are
    full. Returns the key, ``piece`` from 0, ``start`` in the document, ``length``, and ``ids`` as
    little-endian 32-bit numbers or, with ``checksums``, their CRC-32 as ``ids_crc32``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def cut(texts: pa.Array) -> pa.Array:
        arrays = []
        for some in _strings(texts):
            rows = []
            for text in some:
                ids = _encoder(definition).packed_ids(text).tobytes() + end
                total = len(ids) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                rows.append([{"piece": i, "start": a, "length": b - a, name: made(ids[4 * a:4 * b])}
                             for i, (a, b) in enumerate(zip(starts, [*starts[1:], total]))])
            arrays.append(pa.array(rows, kind))
        return pa.concat_arrays(arrays) if arrays else pa.array([], kind)

    end = np.array([end_id], "<u4").tobytes()
    name, made, sql, arrow = ("ids_crc32", zlib.crc32, "long", pa.int64()) if checksums else ("ids", bytes, "binary", pa.binary())
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), (name, arrow)]))
    pieces = F.arrow_udf(cut, f"array<struct<piece: int, start: long, length: long, {name}: {sql}>>")
    return in_small_batches(documents).select(key, F.explode(pieces(F.col(text))).alias("_piece")).select(key, "_piece.*")
