"""Token counts of texts under a sentencepiece BPE model, without making the tokens.

The count is the number of initial symbols less the number of merges. Merges
are found as the model defines them: a heap gives the adjacent pair of lowest
rank, leftmost first, and a linked list joins it. White space begins a piece
and never ends one, so a text is counted word by word, and words are
remembered.
"""

from __future__ import annotations

import heapq
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import in_slices
from barsmith.llm.worker_memory import kept

SPACE = "▁"
#: Remembered words per Python worker; longer ones than ``LONG`` characters are counted each time.
REMEMBERED, LONG = 500_000, 60


class PieceCounter:
    """Counts the tokens that the model gives a text."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(library.get_piece_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.rank = {library.id_to_piece(i): -library.get_score(i) for i in ids}
        self.touching = {p[i:i + 2] for p in self.rank for i in range(len(p) - 1)}
        if any(pair[0] != SPACE and pair[1] == SPACE for pair in self.touching):
            raise ValueError("a piece of this model spans white space after a word")
        self.words: dict[str, int] = {}
        self.parts: dict[str, int] = {}

    def count(self, text: str) -> int:
        """The number of tokens of ``text``, without added ones."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        words = text.split(SPACE)[1:]
        if "" in words:
            return sum(self._word(w) for w in re.findall(f"{SPACE}+[^{SPACE}]*", text))
        total, known = 0, self.words
        for word in words:
            n = known.get(word)
            total += self._word(SPACE + word, word) if n is None else n
        return total

    def _word(self, word: str, key: str | None = None) -> int:
        """Cut between characters that no piece holds side by side, and sum up the parts."""
        total = begin = 0
        for i in range(1, len(word) + 1):
            if i == len(word) or word[i - 1:i + 1] not in self.touching:
                part, begin = word[begin:i], i
                n = self.parts.get(part)
                if n is None:
                    n = self._merge(part)
                    if len(part) <= LONG:
                        self._remember(self.parts, part, n)
                total += n
        if key is not None and len(key) <= LONG:
            self._remember(self.words, key, total)
        return total

    @staticmethod
    def _remember(known: dict[str, int], key: str, n: int) -> None:
        if len(known) >= REMEMBERED:
            known.clear()
        known[key] = n

    def _merge(self, part: str) -> int:
        size = len(part)
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the symbol that begins at each place
        heap: list[tuple[float, int, int, int]] = []

        def propose(left: int) -> None:
            middle = end[left]
            if middle < size and (rank := self.rank.get(part[left:end[middle]])) is not None:
                heapq.heappush(heap, (rank, left, middle, end[middle]))

        for i in range(size - 1):
            propose(i)
        while heap:
            _, left, middle, right = heapq.heappop(heap)
            if end[left] != middle or end[middle] != right:
                continue  # one of the two has been merged since
            end[left], end[middle] = right, -1
            if right < size:
                before[right] = left
                propose(left)
            if before[left] >= 0:
                propose(before[left])
        total = at = 0
        while at < size:
            symbol, at = part[at:end[at]], end[at]
            total += 1 if symbol in self.rank else len(symbol.encode())  # unknown characters become bytes
        return total


def piece_counter(model: bytes) -> PieceCounter:
    """The worker's counter for a model file's content."""
    return kept(("counter", model), lambda: PieceCounter(model))


def count_tokens(docs: DataFrame, model_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    A null or empty text has no bytes and no tokens. Texts are counted whole,
    rows one by one, so repeated rows give repeated results. The model file is
    read here and sent to the executors.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def count(batches):
        counter = piece_counter(model)
        for batch in batches:
            for part in in_slices(batch, "text"):
                counts = [counter.count(text or "") for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part[c].combine_chunks() if isinstance(part[c], pa.ChunkedArray) else part[c] for c in ("id", "n_bytes")), pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    counted = texts.mapInArrow(count, f"id {dict(docs.dtypes)[id_col]}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
