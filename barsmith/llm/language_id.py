"""Language identification by unigrams of word pieces, summed over all segmentations.

A language is a probability for every piece of a fixed public vocabulary. The
probability of a word is the sum, over all ways to cut it into pieces, of the
products of their probabilities; a forward pass adds them up without listing
them. Piece probabilities are fitted by expectation maximisation, which needs
the same sums from both ends of a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import in_slices, mix
from barsmith.llm.worker_memory import kept
from barsmith.sinks.workspace import stage

LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"
#: Documents per language that the fit looks at, and its rounds.
FIT_DOCUMENTS, FIT_ROUNDS = 500, 3
#: Probability of a character that no piece covers, and the count that every piece has from the start.
UNKNOWN, PRIOR = 1e-7, 0.01
REMEMBERED = 300_000


def _keys(chars: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For words of equal length, as rows of code points: hashes of their substrings, by length up to ``longest``."""
    key = np.zeros(chars.shape, np.uint64)
    for n in range(min(longest, chars.shape[1])):
        key = mix(key[:, :chars.shape[1] - n] + chars[:, n:] + np.uint64(1))
        yield key


def _chars(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _text_words(text: str | None) -> list[str]:
    """Words in lower case, each beginning with a mark, so that pieces know where a word begins."""
    return [START + w for w in LETTERS.findall((text or "").lower())]


class Pieces:
    """The vocabulary, found by the hashes of its pieces."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = {library.id_to_piece(i).lower() for i in range(library.get_piece_size()) if not library.is_byte(i)}
        by_length: dict[int, list[str]] = {}
        for piece in sorted(p for p in pieces if LETTERS.fullmatch(p.removeprefix(START) or "a")):
            by_length.setdefault(len(piece), []).append(piece)
        self.longest = max(by_length)
        self.keys = np.sort(np.concatenate([list(_keys(_chars(group), n))[-1][:, 0] for n, group in by_length.items()]))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the pieces; one more than the last for other strings."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, len(self.keys))

    def within(self, words: list[str]) -> list[np.ndarray]:
        """The pieces in words of equal length, by their length and where they begin."""
        found = [self.find(k).astype(np.int32) for k in _keys(_chars(words), self.longest)]
        found[0][found[0] == len(self.keys)] += 1  # any character may stand alone
        return found


def with_unknown(table: np.ndarray) -> np.ndarray:
    """The table of probabilities with rows for what is no piece, and for a character that no piece covers."""
    return np.vstack([table, np.zeros(table.shape[1]), np.full(table.shape[1], UNKNOWN)])


def growth(found: list[np.ndarray], table: np.ndarray) -> Iterator[np.ndarray]:
    """The forward sums, each divided by the one before, so that they stay in range in words of any length."""
    since: list[np.ndarray | float] = []  # the sum where a piece of n characters begins, over the last sum
    for end in range(1, found[0].shape[1] + 1):
        since = [1.0, *since[:len(found) - 1]]
        grown = sum(s * table[ids[:, end - n]] for n, (s, ids) in enumerate(zip(since, found, strict=False), 1))
        yield grown
        since = [s / grown for s in since]


def _by_length(words: list[str]) -> list[np.ndarray]:
    lengths = np.array([len(w) for w in words])
    return [np.flatnonzero(lengths == n) for n in np.unique(lengths)]


def vocabulary(model: bytes) -> Pieces:
    """The worker's vocabulary for a model file's content."""
    return kept(("pieces", model), lambda: Pieces(model))


def fit_pieces(pieces: Pieces, words: list[str], counts: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Piece probabilities that make the counted words likely, by expectation maximisation."""
    table = np.full((len(pieces.keys), 1), 1 / len(pieces.keys))
    for _ in range(rounds):
        expected = np.full(len(pieces.keys) + 2, PRIOR)
        for group in _by_length(words):
            for at in np.array_split(group, len(group) // 20_000 + 1):
                found, full = pieces.within([words[i] for i in at]), with_unknown(table)
                grown = [g[:, 0] for g in growth(found, full)]
                behind = [np.ones(len(at))] * (len(grown) + 1)  # the share of all segmentations, by where a piece begins
                for begin in range(len(grown) - 1, -1, -1):
                    share, behind[begin] = np.ones(len(at)), np.zeros(len(at))
                    for n, ids in enumerate(found[:len(grown) - begin], 1):
                        share = share / grown[begin + n - 1]
                        piece = ids[:, begin]
                        used = share * full[piece, 0] * behind[begin + n]
                        behind[begin] = behind[begin] + used
                        np.add.at(expected, piece, counts[at] * used)
        table = (expected[:-2] / expected[:-2].sum())[:, None]
    return table[:, 0]


class Scorer:
    """Scores texts under all languages; words are remembered."""

    def __init__(self, pieces: Pieces, languages: list[str], table: np.ndarray) -> None:
        self.pieces, self.languages, self.table = pieces, languages, with_unknown(table)
        self.place: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def score(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability, all languages being equally likely before."""
        words = [_text_words(t) for t in texts]
        if len(self.place) > REMEMBERED:
            self.place, self.scores = {}, self.scores[:0]
        new = list(set().union(*words) - self.place.keys())
        rows = np.zeros((len(new), len(self.languages)))
        for group in _by_length(new) if new else ():
            for at in np.array_split(group, len(group) // 5_000 + 1):
                rows[at] = sum(map(np.log, growth(self.pieces.within([new[i] for i in at]), self.table)))
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
        self.scores = np.vstack([self.scores, rows])
        out = []
        for text in words:
            if not text:
                out.append(("und", 0.0))
                continue
            total = self.scores[np.fromiter(map(self.place.__getitem__, text), np.int64, len(text))].sum(axis=0)
            best = int(total.argmax())
            out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def identify_languages(docs: DataFrame, labelled: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Per document its id, lang_pred and score (0 to 1), from the text alone.

    ``labelled`` rows with a language teach the model, which looks at about
    ``fit_documents`` of each language, chosen by a hash of the id. A text that
    is null or has no letter, or any text if nothing is labelled, is ``und`` with
    score 0. All texts are scored whole, rows one by one.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    labelled = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw"), F.col(text_col).alias("text"))
    share = labelled.groupBy("lang").agg((F.lit(fit_documents) / F.count("*")).alias("share"))
    sample = labelled.join(F.broadcast(share), "lang").where(F.pmod("draw", F.lit(1_000_000)) < F.col("share") * 1_000_000).select("lang", "text")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = pd.Series([w for t in rows["text"] for w in _text_words(t)], dtype=object).value_counts()
        pieces = vocabulary(model)
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "table": [fit_pieces(pieces, list(counts.index), counts.to_numpy(float))]})

    # One row per language, each with a probability for every piece of the vocabulary.
    fitted = stage(spark, sample.groupBy("lang").applyInPandas(fit, "lang string, table array<double>"), "languages").orderBy("lang").toPandas()
    languages = list(fitted["lang"])
    table = np.array([np.array(x) for x in fitted["table"]]).T

    def predict(batches):
        scorer = Scorer(vocabulary(model), languages, table) if languages else None
        for batch in batches:
            for part in in_slices(batch, "text"):
                texts = part["text"].to_pylist()
                found = scorer.score(texts) if scorer else [("und", 0.0)] * len(texts)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array([x for x, _ in found]), pa.array([s for _, s in found])], names=["id", "lang_pred", "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        predict, f"id {dict(docs.dtypes)[id_col]}, lang_pred string, score double").withColumnRenamed("id", id_col)
