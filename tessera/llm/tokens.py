"""Fast whole-text encoding with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

# Distinct text units whose ids a task remembers; past it, the most used quarter stays.
REMEMBERED = 600_000
# Characters of text whose units are looked up together.
TOGETHER = 1_000_000

# A single space between two characters that aren't white space always starts a new
# token (byte-level vocabularies keep it with the next word, the others drop it).
_CUT = re.compile(r"(?<=\S)(?= \S)")
_WHITE = [c for c in map(chr, range(0x3001)) if c.isspace() and c != " "]

# Plain text: line feeds, printable ASCII and the accented letters of Latin-1.  All versions of
# Unicode agree on their classes and lower case, and no normal form changes them.
_PLAIN = re.compile("[\n -~À-ÖØ-öø-ÿ]+").fullmatch
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
_LETTERS, _SIGNS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", r"[!-/:-@\[-`{-~]+"
# How tokenizers cut text before their model encodes it, and the same for units of plain text that "\0" ends.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORDS = {"Regex": _ENDINGS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_RULES = [
    (_BYTE_LEVEL | {"use_regex": True}, rf"{_ENDINGS}| ?{_LETTERS}| ?[0-9]+| ?{_SIGNS}|\s+(?![^\s\0])|\s+|\0"),
    (
        {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": _WORDS, "behavior": "Removed", "invert": True}, _BYTE_LEVEL | {"use_regex": False},
        ]},
        rf"{_ENDINGS}|{_LETTERS}|[0-9]|{_SIGNS}|\0",
    ),
]
# Models know bytes as letters of their own; tabs part the pieces.
_BYTES = {n: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(n))[0][0] for n in range(256)} | {9: " "}
_LOWER = {"type": "Lowercase"}
_WITHOUT_EFFECT = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}]
# Bytes of plain text in UTF-8: white space and ends of texts, letters, digits, signs.
_WHITE_BYTE, _LETTER, _DIGIT, _SIGN = range(4)
_KINDS = np.array([
    _WHITE_BYTE if n <= 32 else _LETTER if n > 127 or chr(n).isalpha() else _DIGIT if chr(n).isdigit() else _SIGN for n in range(256)
], np.uint8)
_LOWER_BYTES = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _plain_cutter(tokenizer: Tokenizer) -> Callable[[str], list[str]] | None:
    """Cuts plain text into the pieces that the model of ``tokenizer`` encodes; none if its rules aren't known here."""
    rules = json.loads(tokenizer.to_str())
    steps = rules["normalizer"]
    steps = steps["normalizers"] if steps and steps["type"] == "Sequence" else [steps] if steps else []
    find = next((re.compile(own).findall for rule, own in _RULES if rule == rules["pre_tokenizer"]), None)
    if not find or not all(t["special"] for t in rules["added_tokens"]) or rules["truncation"] or rules["post_processor"]:
        return None
    if len(tokenizer.model.tokenize(_BYTES[0])) != 1 or rules["model"].get("unk_token"):
        return None  # the byte 0 could not tell where units end
    if not steps:
        return find
    # White space only parts the pieces of the second rule, so that its kind has no effect there.
    if rules["pre_tokenizer"] != _RULES[1][0] or not all(step in [_LOWER, *_WITHOUT_EFFECT] for step in steps):
        return None
    return (lambda text: find(text.lower())) if _LOWER in steps else find


def _cut_words(texts: list[str], lower: bool) -> tuple[pa.Array, np.ndarray]:
    """The pieces of plain texts by the second rule, and how many there are up to each text's end."""
    data = np.frombuffer("\0".join([*texts, ""]).encode(), np.uint8)
    if lower:
        data = _LOWER_BYTES[data]
        data[1:][(data[:-1] == 0xC3) & (data[1:] != 0x9F)] |= 0x20  # the accented capitals; 0x9F is ß
    kinds = _KINDS[data]
    starts = kinds != _WHITE_BYTE
    starts[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
    # An apostrophe that starts a piece takes an ending such as 's or 'll with it.
    at = np.flatnonzero(starts & (data == ord("'")))
    at = at[kinds[at + 1] == _LETTER]
    pairs = data[at + 1].astype(np.int64) << 8 | data[at + 2]
    size = np.where(np.isin(data[at + 1], list(b"stmd")), 1, 2 * np.isin(pairs, [int.from_bytes(x) for x in (b"re", b"ve", b"ll")]))
    at, size = at[size > 0], size[size > 0]
    starts[at + 1] = False
    starts[at + 1 + size] = kinds[at + 1 + size] != _WHITE_BYTE
    limits = np.searchsorted(np.flatnonzero(starts), np.flatnonzero(data == 0))
    kept = kinds != _WHITE_BYTE
    data, offsets = data[kept], np.flatnonzero(np.append(starts[kept], True))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)), limits


def _piece_encoder(tokenizer: Tokenizer) -> Tokenizer:
    """The model of ``tokenizer`` alone, for pieces that white space parts."""
    pieces = Tokenizer(tokenizer.model)
    pieces.encode_special_tokens = True
    pieces.pre_tokenizer = WhitespaceSplit()
    return pieces


class _Numbers(dict):
    """Numbers units in the order in which they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, unit: str) -> int:
        number = self[unit] = len(self)
        self.new.append(unit)
        return number


class TextEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``, remembering frequent words.

    Texts are cut only where every token must end, each distinct unit is encoded by
    the library once, and a text's ids are its units' ids in order.  The strings of
    special tokens count as ordinary text.  A unit is known by its characters after
    the space that starts it; a text's first unit has none and is known with one instead.
    Where white space only parts tokens, the units of plain text are the pieces that the
    tokenizer's model encodes, of which far fewer differ.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.cut_plain, self.pieces = _plain_cutter(self.tokenizer), _piece_encoder(self.tokenizer)
        self.lower = self.cut_plain is not None and self.cut_plain("A") == ["a"]
        self.by_piece = self.cut_plain is not None and self.cut_plain(" a") == self.cut_plain("a")
        self.number = _Numbers()
        self.ids = np.zeros(1 << 20, dtype=np.uint32)
        self.starts, self.counts, self.uses = np.zeros((3, 1 << 16), dtype=np.int64)
        self.used = 0

    def _forget(self) -> None:
        """Keep the most used quarter of the units."""
        kept = np.argsort(-self.uses[: len(self.number)], kind="stable")[: REMEMBERED // 4]
        units, self.number = list(self.number), _Numbers()
        self.number.update((units[i], n) for n, i in enumerate(kept.tolist()))
        starts, counts = self.starts[kept], self.counts[kept]
        ends = np.cumsum(counts)
        self.used = int(ends[-1])
        ids = self.ids[np.repeat(starts - ends + counts, counts) + np.arange(self.used)]
        self.ids = np.zeros(max(1 << 20, 2 * self.used), dtype=np.uint32)
        self.ids[: self.used] = ids
        uses = self.uses[kept] // 2
        self.starts, self.counts, self.uses = np.zeros((3, max(1 << 16, 2 * len(kept))), dtype=np.int64)
        self.starts[: len(kept)], self.counts[: len(kept)], self.uses[: len(kept)] = ends - counts, counts, uses

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each unit's ids, and all ids in order."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return counts, np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))

    def _encode_plain(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for plain text: the library's model alone takes a fraction of the time of all its steps."""
        pieces = "\t".join(self.cut_plain("\0".join([*units, ""]))).translate(_BYTES)
        found = self.pieces.encode_batch_fast([pieces], add_special_tokens=False)[0].ids
        ids = np.fromiter(found, np.uint32, len(found))
        ends = np.flatnonzero(ids == ids[-1])  # no id of plain text holds the byte 0
        return np.diff(ends, prepend=-1) - 1, np.delete(ids, ends)

    def _learn(self) -> None:
        units, self.number.new = self.number.new, []
        first = len(self.number) - len(units)
        while len(self.number) > len(self.starts):
            self.starts, self.counts, self.uses = (
                np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.counts, self.uses)
            )
        # A single odd character takes a unit through all of the library's steps.
        plain = np.fromiter((self.cut_plain is not None and _PLAIN(u) is not None for u in units), bool, len(units))
        for encode, which in ((self._encode_plain, np.flatnonzero(plain)), (self._encode_units, np.flatnonzero(~plain))):
            for at in range(0, len(which), 10_000):
                part = which[at : at + 10_000]
                counts, flat = encode([u[1:] if u[0] == " " else " " + u for u in map(units.__getitem__, part.tolist())])
                while self.used + len(flat) > len(self.ids):
                    self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
                self.ids[self.used : self.used + len(flat)] = flat
                self.starts[first + part] = self.used + np.cumsum(counts) - counts
                self.counts[first + part] = counts
                self.used += len(flat)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Each whole text's ids, as unsigned 32-bit integers; none for a null text."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > TOGETHER:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.number) > REMEMBERED:
            self._forget()
        plain = [self.by_piece and _PLAIN(text) is not None for text in texts]
        found = {
            kind: self._look_up(*number([text for text, p in zip(texts, plain) if p == kind]))
            for kind, number in ((True, self._number_pieces), (False, self._number_units)) if kind in plain
        }
        for kind in plain:
            yield next(found[kind])

    def _number_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all units of plain texts, and how many there are up to each text's end."""
        pieces, limits = _cut_words(texts, self.lower)
        pieces = pieces.dictionary_encode()
        differ = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()  # to_pylist takes ten times as long
        known = np.fromiter(map(self.number.__getitem__, differ), np.int64, len(differ))
        self._learn()
        return known[pieces.indices.to_numpy()], limits

    def _number_units(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any texts."""
        units: list[str] = []
        limits = []
        for text in texts:
            if text:
                if self.lower and text.isascii():  # the tokenizer does so too; fewer units differ
                    text = text.lower()
                first = len(units)
                units += self._cut(text) if self._odd(text) else text.split(" ")
                units[first] = " " + units[first]
            limits.append(len(units))
        known = np.fromiter(map(self.number.__getitem__, units), np.int64, len(units))
        self._learn()
        return known, np.array(limits)

    def _look_up(self, known: np.ndarray, limits: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text, from the numbers of all units."""
        self.uses[: len(self.number)] += np.bincount(known, minlength=len(self.number))
        counts = self.counts[known]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[known] - ends[:-1], counts) + np.arange(ends[-1])]
        limits = ends[np.concatenate([[0], limits])].tolist()
        for a, b in zip(limits[:-1], limits[1:]):
            yield ids[a:b]

    @staticmethod
    def _odd(text: str) -> bool:
        """Whether some space may stand beside other white space, or at an end."""
        if "  " in text or text[0].isspace() or text[-1].isspace():
            return True
        return any(c in text and (" " + c in text or c + " " in text) for c in _WHITE)

    @staticmethod
    def _cut(text: str) -> list[str]:
        cuts = [-1, *(m.start() for m in _CUT.finditer(text)), len(text)]
        return [text[a + 1 : b] for a, b in zip(cuts[:-1], cuts[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, which keeps what it has learned from task to task."""
    return TextEncoder(path)
