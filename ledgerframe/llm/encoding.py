"""Whole-text tokenization that encodes each distinct word once.

Most of a corpus is the same words again and again.  Texts are cut into chunks
where the tokenizer itself always starts anew, each distinct chunk is encoded
once per Python worker, and the ids of the chunks are joined.  The result equals
encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks that each of the two cache generations holds (about 60 MB).
GENERATION = 300_000
#: Characters of the texts that are encoded together.
GROUP_CHARS = 2_000_000
#: Unseen words that the tokenizer gets at once; it holds some 500 bytes for each.
WORDS_TOGETHER = 20_000
#: Longer chunks are not kept in the cache.
LONGEST_KEPT = 100

_SPACES = b"\t\n\x0b\x0c\r "
_MARKS = b",.!?;:*#$%&()"
_LETTERS = bytes([*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])
#: First bytes of the white space beyond ASCII.
_WIDE_SPACES = b"\xc2\xe1\xe2\xe3"
#: One word of Latin letters that normalization leaves as they are, but for their case.
_WORD = re.compile("[ ]?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]{1,99}")


def _among(values: bytes) -> np.ndarray:
    """A table that tells for each byte whether it is among ``values``."""
    found = np.zeros(256, bool)
    found[list(values)] = True
    return found


def _packed(kind: pa.DataType, offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """The strings or binary values that lie end to end in ``values``, without a copy."""
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


_IS_SPACE, _IS_MARK, _IS_LETTER = _among(_SPACES), _among(_MARKS), _among(_LETTERS)


class TextEncoder:
    """Encodes texts to little-endian id bytes, the end id appended to each.

    ``definition`` is the JSON of a tokenizer of the ``tokenizers`` library.
    Ids take two bytes each if the vocabulary allows, else four (``width``).
    The cache has two generations: once the newer is full it becomes the older,
    and chunks in use move over, so rare ones drop out.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer, pre_tokenizers

        made = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.width = id_width(definition)
        self.end = np.array([end_id], f"<u{self.width}").tobytes()
        self.kind = _kind(made)
        self.border = _border_ids(made, self.kind)
        # the same model for lines that are one normalized word each
        self.word_tokenizer = Tokenizer(self.tokenizer.model)
        self.word_tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split("\n", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        # white space before an added token ends a text of its own
        self.solid = ~_among(_SPACES + _WIDE_SPACES + b"".join(t["content"].encode()[:1] for t in made["added_tokens"]))
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, f"<u{self.width}").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """Encode words as lines of one text and tell their ids apart by the mark that each word's first or last id bears."""
        text, alone = "\n".join(words), None
        if self.kind == "spaced words":  # a word without a space gets a line with only a space ahead, whose id bears the mark
            alone = np.array([x[0] != " " for x in words])
            text = "\n".join([" \n" + x if x[0] != " " else x for x in words])
        ids = np.array(self.word_tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, f"<u{self.width}")
        at = np.flatnonzero(self.border[ids])
        if len(at) != len(words):  # a word that the tokenizer does not know
            return self._direct(words)
        if alone is None:
            offsets = np.append(0, at + 1)
        else:
            ids = np.delete(ids, at[alone])
            offsets = np.append(at - np.cumsum(alone) + alone, len(ids))
        return _packed(pa.binary(), offsets * self.width, ids).to_numpy(zero_copy_only=False).tolist()

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        """The ids of chunks that the newer cache lacks; all but long ones are added to it."""
        if len(self.newer) > GENERATION:
            self.older, self.newer = self.newer, {}
        made = {c: self.older[c] for c in chunks if c in self.older}
        unseen = [c for c in chunks if c not in made] if made else chunks
        words = [c for c in unseen if _WORD.fullmatch(c)] if self.kind else []
        if words:
            # without spaces and in lower case, fewer words differ
            forms = "\n".join(words).replace(" ", "").lower().split("\n") if self.kind == "words" else words
            distinct = list(set(forms))
            ids = {}
            for first in range(0, len(distinct), WORDS_TOGETHER):
                some = distinct[first : first + WORDS_TOGETHER]
                ids.update(zip(some, self._words(some), strict=True))
            made.update(zip(words, map(ids.__getitem__, forms), strict=True))
        self.newer.update(made)
        others = [c for c in unseen if c not in made]
        for chunk, ids in zip(others, self._direct(others), strict=True):
            made[chunk] = ids
            if len(chunk) <= LONGEST_KEPT:
                self.newer[chunk] = ids
        return made

    def _starts(self, raw: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Where chunks start in joined UTF-8 texts: at every text, and where the tokenizer starts anew whatever stands around.

        That is before the last white space ahead of a word, after it unless it
        is a plain space, and between a letter and a mark.
        """
        cut = np.zeros(len(raw) + 1, bool)
        if self.kind:
            space, solid, letter, mark = _IS_SPACE[raw], self.solid[raw], _IS_LETTER[raw], _IS_MARK[raw]
            accented = np.flatnonzero(raw[:-1] == 0xC3)  # these two bytes are a letter, but for the signs of times and division
            accented = accented[~np.isin(raw[accented + 1], (0x97, 0xB7))]
            letter[accented] = letter[accented + 1] = True
            ahead = space[:-1] & solid[1:]
            cut[:-2] = ahead
            cut[borders[1:] - 1] = False  # what follows is another text
            cut[1:-1] |= (ahead & (raw[:-1] != ord(" "))) | (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
        cut[borders] = True
        return np.flatnonzero(cut[:-1])

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        parts = [text.encode() for text in texts]
        raw, borders = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
        starts = self._starts(raw, borders)
        chunks = _packed(pa.string(), np.append(starts, len(raw)), raw).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.newer.get, distinct))
        if None in ids:
            learned = self._learn([c for c, x in zip(distinct, ids, strict=True) if x is None])
            ids = [learned[c] if x is None else x for c, x in zip(distinct, ids, strict=True)]
        joined = pa.array(ids, pa.binary()).take(chunks.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(joined).to_numpy(), dtype=np.int64))
        found = memoryview(joined.buffers()[2] or b"")
        for a, b in pairwise(ends[np.searchsorted(starts, borders)].tolist()):
            yield b"".join([found[a:b], self.end])

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text (null counts as empty) and the end id; several texts are encoded together."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def encode(self, text: str | None) -> bytes:
        """The ids of one text and the end id."""
        return next(self.encode_all([text]))


def tokenizer_definition(name: str) -> str:
    """The JSON of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def id_width(definition: str) -> int:
    """Bytes per id: 2 for vocabularies of up to 65,536 ids, else 4."""
    made = json.loads(definition)
    top = max([*made["model"]["vocab"].values(), *[t["id"] for t in made["added_tokens"]]])
    return 2 if top < 65_536 else 4


def _border_ids(made: dict, kind: str) -> np.ndarray:
    """Which ids begin a spaced word, or end a word, by the mark in their token."""
    vocabulary = made["model"]["vocab"]
    border = np.zeros(max([*vocabulary.values(), *[t["id"] for t in made["added_tokens"]]]) + 1, bool)
    if kind:
        suffix = made["model"].get("end_of_word_suffix")
        border[[n for x, n in vocabulary.items() if (x.startswith("\u0120") if kind == "spaced words" else x.endswith(suffix))]] = True
    return border


def _kind(made: dict) -> str:
    """Where texts may be cut: at any space, before the space of a spaced word, or nowhere ("")."""
    splitter = made.get("pre_tokenizer") or {}
    steps = splitter.get("pretokenizers", [splitter])
    if made.get("normalizer") is None and len(steps) == 1 and steps[0].get("type") == "ByteLevel":
        return "spaced words" if steps[0].get("use_regex") and not steps[0].get("add_prefix_space") else ""
    drops_space = steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert")
    return "words" if drops_space and made["model"].get("end_of_word_suffix") else ""


_encoders: dict[tuple[int, int], TextEncoder] = {}


def worker_encoder(definition: str, end_id: int) -> TextEncoder:
    """This Python worker's encoder; tasks that share the worker share its cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
    key = (hash(definition), end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition, end_id)
    return _encoders[key]
