"""Licence notices in documents, found by comparing text windows with templates.

Texts are cut into overlapping windows, in one grid for each range of template
lengths, so that every passage as long as a template lies in some window. A
window and a template are compared by *MinHash*: the smallest values that
several hash functions give their shingles. Each value is a band of its own,
and one that agrees retrieves the window. Only there is the share of each
template's shingles counted exactly, for every start.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.license_templates import TEMPLATES
from barsmith.llm.words import LETTERS_AND_DIGITS, in_slices, mix, split_words, window_hashes

SHINGLE_WORDS, CONTAINED = 5, 0.8
#: Templates of fewer shingles must be found whole: often their last word is the version.
SHORT = 10


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, each one's first word, and the first word of each text."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    starts = words.windows(SHINGLE_WORDS)
    return window_hashes(words.hashes(fold=True), starts, SHINGLE_WORDS), starts, words.first


#: Chance that all bands miss the least similar passage that counts.
MISSED = 1e-5
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_LOW = np.uint64(0xFFFF)


class Grid:
    """Windows for templates of some lengths, and the MinHash values of these templates."""

    def __init__(self, templates: list[np.ndarray]) -> None:
        shortest, self.longest = min(map(len, templates)), max(map(len, templates))
        self.step = self.longest // 4 + 1
        self.steps = -(-(self.longest + self.step - 1) // self.step)
        found = shortest if shortest < SHORT else CONTAINED * shortest
        alike = found / (self.step * self.steps + shortest - found)
        bands = 1 if alike == 1 else math.ceil(math.log(MISSED) / math.log(1 - alike))
        self.known = [np.unique([(t * factor).min() for t in templates]) for factor in _FACTORS[:bands]]
        self.low = []  # which last bits occur, as a quick test before the exact one
        for known in self.known:
            self.low.append(np.zeros(int(_LOW) + 1, bool))
            self.low[-1][known & _LOW] = True

    def retrieve(self, hashed: np.ndarray, band: int) -> np.ndarray:
        """First shingles of the windows whose smallest value is that of a template."""
        least = np.minimum.reduceat(hashed, np.arange(0, len(hashed), self.step)) if self.step > 1 else hashed
        for width in range(1, self.steps):  # the smallest of as many steps as a window has
            if width == 1:
                steps, least = np.append(least, np.full(self.steps, ~np.uint64(0))), least.copy()
            np.minimum(least, steps[width:width + len(least)], out=least)
        maybe = np.flatnonzero(self.low[band][least & _LOW])
        return maybe[np.isin(least[maybe], self.known[band])] * self.step


class Bands:
    """Retrieves the places where a text may hold a template; each MinHash value is a band."""

    def __init__(self, shingles: list[np.ndarray]) -> None:
        # Templates whose lengths differ by less than a quarter share a grid.
        groups: dict[int, list[np.ndarray]] = {}
        for one in sorted(shingles, key=len, reverse=True):
            groups.setdefault(next((g for g in groups if len(one) > 3 * g // 4), len(one)), []).append(one)
        self.grids = [Grid(same) for same in groups.values()]

    def near(self, hashes: np.ndarray) -> np.ndarray:
        """Which shingles of the texts lie in or around a retrieved window."""
        edge = np.zeros(len(hashes) + 1, np.int64)
        for band in range(max(len(g.known) for g in self.grids) if len(hashes) else 0):
            hashed = hashes * _FACTORS[band]
            for grid in self.grids:
                if band < len(grid.known):
                    begin = grid.retrieve(hashed, band)
                    np.add.at(edge, np.maximum(begin - grid.longest, 0), 1)
                    np.add.at(edge, np.minimum(begin + grid.step * grid.steps + grid.longest, len(hashes)), -1)
        return np.flatnonzero(np.cumsum(edge[:-1]) > 0)


class Templates(NamedTuple):
    """Templates by their shingles.

    ``keys``: all distinct shingles in order; ``begins``: where the templates of each one begin in
    ``holders``, and the end; ``distinct``, ``lengths``: each template's shingles without and with repeats.
    """

    keys: np.ndarray
    begins: np.ndarray
    holders: np.ndarray
    distinct: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Templates:
        hashes, starts, first = shingle_hashes(pa.array(texts, pa.string()))
        owner = np.searchsorted(first, starts, "right") - 1
        pairs = np.unique(np.rec.fromarrays([hashes, owner], names="key,owner"))
        keys, begins = np.unique(pairs.key, return_index=True)
        return cls(keys, np.append(begins, len(pairs)), pairs.owner, np.bincount(pairs.owner, minlength=len(texts)), np.bincount(owner, minlength=len(texts)))

    def shares(self, hashes: np.ndarray, starts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Template, first word and share of the template's shingles, for each window that begins with one of them.

        Then the shingle it begins with, as a place in ``keys``, and the number of the first window
        behind it. A window ends with its text. No other window has a greater share than the next one that begins so.
        """
        key = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        hit = np.flatnonzero(self.keys[key] == hashes)
        key, word = key[hit], starts[hit]
        times = np.diff(self.begins)[key]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        template, key, word = self.holders[np.repeat(self.begins[key], times) + nth], np.repeat(key, times), np.repeat(word, times)
        order = np.lexsort((word, template))
        template, key, word = template[order], key[order], word[order]
        # All templates on one line, each with room for all words.
        base = template * (int(first[-1]) + 1)
        same = np.lexsort((word, key, template))
        again = (key[same][1:] == key[same][:-1]) & (template[same][1:] == template[same][:-1])
        before = np.full(len(word), -1)
        before[same[1:][again]] = word[same[:-1][again]]
        # A shingle counts in windows that begin after its last occurrence, in its text, and near enough.
        text = np.searchsorted(first, word, "right") - 1
        after = np.maximum(np.maximum(before, word - self.lengths[template]), first[text] - 1)
        opened = np.searchsorted(base + word, base + after, "right")
        count = np.cumsum(np.bincount(opened, minlength=len(word))) - np.arange(len(word))
        behind = np.searchsorted(base + word, base + np.minimum(word + self.lengths[template], first[text + 1]))
        return template, word, count / self.distinct[template], key, behind


def _explained(text: np.ndarray, name: np.ndarray, key: np.ndarray, wording: np.ndarray) -> np.ndarray:
    """Pairs text * licences + licence whose wording in the text is all another found licence's, which has more.

    ``text``, ``name`` and ``key`` list the shingles found, and ``wording`` has the shingles of each licence.
    """
    pairs, begins = np.unique(text * len(wording) + name, return_index=True)
    if not len(pairs):
        return pairs
    foreign = np.logical_or.reduceat(~wording.T[key], begins)  # has the pair a shingle that the other licence lacks?
    texts, row = np.unique(pairs // len(wording), return_inverse=True)
    own = pairs % len(wording)
    has_more = np.zeros((len(texts), len(wording), len(wording)), bool)
    has_more[row, own] = foreign
    explained = (~foreign & has_more[row, :, own]).any(axis=1)
    return pairs[explained]


def find_licenses(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence found in it: its id, license, first_word and contained.

    A licence is found where a window holds at least :data:`CONTAINED` of the
    5-word shingles of one of its templates, or all if they are fewer than
    :data:`SHORT`; A-Z count as a-z, and punctuation does not count. Wording that
    licences share counts for those that the document shows by wording of their
    own, or else for all of them. By default the licences are those of
    :mod:`barsmith.llm.license_templates`. ``first_word`` is the number of the word at which the best
    match begins, and ``contained`` its share. Templates must have five words
    or more. Null, empty and shorter texts match nothing; rows that repeat a
    document give repeated rows.
    """
    known = [(name, text) for name, texts in templates.items() for text in texts]
    names = sorted(templates)
    license_of = np.array([names.index(name) for name, _ in known])
    wanted = Templates.of([text for _, text in known])
    if not wanted.distinct.all():
        raise ValueError(f"a licence template has fewer than {SHINGLE_WORDS} words")
    needed = np.where(wanted.distinct < SHORT, 1, CONTAINED)
    hashes, starts, first = shingle_hashes(pa.array([text for _, text in known], pa.string()))
    bands = Bands(np.split(hashes, np.searchsorted(starts, first[1:-1])))
    wording = np.zeros((len(names), len(wanted.keys)), bool)
    wording[license_of[wanted.holders], np.repeat(np.arange(len(wanted.keys)), np.diff(wanted.begins))] = True

    def scan(batches):
        for batch in batches:
            for part in in_slices(batch, "text"):
                hashes, starts, first = shingle_hashes(part["text"])
                near = bands.near(hashes)
                hashes, starts = hashes[near], starts[near]
                template, word, share, key, behind = wanted.shares(hashes, starts, first)
                name, text = license_of[template], np.searchsorted(first, word, "right") - 1
                enough = np.flatnonzero(share >= needed[template])
                inside = np.cumsum(np.bincount(enough, minlength=len(word) + 1) - np.bincount(behind[enough], minlength=len(word) + 1))[:-1] > 0
                order = np.flatnonzero(inside)[np.lexsort((name[inside], text[inside]))]
                explained = _explained(text[order], name[order], key[order], wording)
                enough = enough[~np.isin(text[enough] * len(names) + name[enough], explained)]
                name, text, word, share = name[enough], text[enough], word[enough], share[enough]
                order = np.lexsort((word, -share, name, text))
                best = order[np.unique(text[order] * len(names) + name[order], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([
                    part["id"].take(pa.array(text[best])), pa.array([names[i] for i in name[best]], pa.string()),
                    pa.array(word[best] - first[text[best]], pa.int64()), pa.array(share[best], pa.float64()),
                ], names=["id", "license", "first_word", "contained"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {dict(docs.dtypes)[id_col]}, license string, first_word long, contained double").withColumnRenamed("id", id_col)
