"""Token ids of texts from a tokenizer file of the ``tokenizers`` library.

The library spends most of its time on words it has seen before. Both kinds of
tokenizer used here never join characters across a space, so a text is cut at
its spaces, each distinct piece is encoded once per worker, and the ids are
put together again. Pieces that are plain words go straight to the library's
model, as its normaliser and its rules for cutting a text leave them whole.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable

from barsmith.llm.worker_memory import kept

#: Remembered pieces per Python worker, of about 210 bytes each; longer ones than ``LONG`` characters are encoded each time.
REMEMBERED, LONG = 1_200_000, 60
#: White space where a cut before each space would change the tokens.
_RUN = re.compile(r" (?=\s|\Z)(?<=\s )")
_SINGLE = re.compile(r"(?<=\S) (?=\S)")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Borders inside a piece that no token crosses: after a word, and after a single line feed before one.
_BORDER = re.compile(rf"(?<=[{_LETTERS}])(?=[!-@\n])|(?<=\S\n)(?=[{_LETTERS}])")
_WORD = re.compile(rf" ?[{_LETTERS}]+")


def _bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


class Pieces(dict):
    """The ids of pieces, found by ``encode`` when first asked for; ``before`` has those of earlier pieces."""

    def __init__(self, encode: Callable[[str], bytes], before: dict[str, bytes]) -> None:
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(piece) <= LONG:
            self[piece] = ids
        return ids


class Encoder:
    """``encode`` gives each text's ids as little-endian 32-bit integers."""

    def __init__(self, tokenizer: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer.decode())
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.with_space = self._ids([" a"]) != self._ids(["a"])
        self.model = self.library.model
        # How the model spells a letter: in lower case or not, and each byte as a character.
        letters = [chr(c) for c in range(256) if _WORD.fullmatch(chr(c))] + [" "] * self.with_space
        normal = self.library.normalizer
        self.spelt = str.maketrans({c: self.library.pre_tokenizer.pre_tokenize_str(normal.normalize_str(c) if normal else c)[0][0] for c in letters})
        # Words are dropped half at a time, so that those in use stay.
        self.known = Pieces(self._piece_ids, {})

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [_bytes(e.ids) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _piece_ids(self, piece: str) -> bytes:
        if not piece[1:].isalpha() and len(parts := _BORDER.split(piece)) > 1:
            return b"".join([self.known[x] for x in parts])
        if _WORD.fullmatch(piece):
            return _bytes([t.id for t in self.model.tokenize(piece.translate(self.spelt))])
        return self._ids([piece])[0]

    def _cut(self, text: str) -> list[str]:
        if not self.with_space:
            return text.split(" ")
        if _RUN.search(text) or "\0" in text:
            first, *rest = _SINGLE.split(text)
            return [first, *[" " + x for x in rest]]
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids without added special tokens; a null text has none."""
        # The library finds special strings anywhere, so texts with one stay whole.
        whole = [text for text in texts if text and any(s in text for s in self.special)]
        encoded = dict(zip(whole, self._ids(whole), strict=True))
        if len(self.known) > REMEMBERED // 2:
            self.known.before = {}
            self.known = Pieces(self._piece_ids, self.known)
        ids_of = self.known.__getitem__
        return [encoded[text] if text in encoded else b"".join(map(ids_of, self._cut(text or ""))) for text in texts]


def encoder(tokenizer: bytes) -> Encoder:
    """The worker's encoder for a tokenizer file's content."""
    return kept(("encoder", tokenizer), lambda: Encoder(tokenizer))


def read_bytes(path: str) -> bytes:
    """A tokenizer file's content, read once and sent to the executors."""
    with open(path, "rb") as file:
        return file.read()
