"""Number of greedy word pieces of texts, in one step per byte.

Word pieces are taken longest first from a vocabulary. A trie over the vocabulary
has, for every state, the state to go on from when no longer piece fits and the
number of pieces that are complete by then, so counting never looks back and
never builds the pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brisa.llm.blocks import RangeHash, text_blocks, words_of
from brisa.llm.tables import documents
from brisa.llm.tokens import tokenizer_file

WORD_START = 0x20        # stands before the first byte of every word


def byte_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file; its letters stand for bytes by a fixed rule."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # Printable bytes stand for themselves, the others for the code points from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return [bytes(letters[c] for c in piece) for piece in vocabulary if all(c in letters for c in piece)]


@dataclass
class PieceCounter:
    """Trie edges as sorted ``state * 256 + byte`` keys, and the failure links with their finished pieces."""

    keys: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    popped: np.ndarray
    finish: np.ndarray

    @classmethod
    def build(cls, pieces: Iterable[bytes]) -> "PieceCounter":
        """``pieces`` must hold every single byte, so that any word can be cut up."""
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            state = 0
            for byte in piece:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                    whole.append(False)
                state = children[state][byte]
            whole[state] = bool(piece)
        if not all(b in children[0] and whole[children[0][b]] for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        link, popped, finish = ([0] * len(children) for _ in range(3))
        queue = [0]
        for state in queue:      # by length, so that links of shorter strings are known
            for byte, child in children[state].items():
                queue.append(child)
                if whole[child]:
                    link[child], popped[child] = 0, 1
                else:
                    at, done = link[state], popped[state]
                    while byte not in children[at]:
                        done += popped[at]
                        at = link[at]
                    link[child], popped[child] = children[at][byte], done
                finish[child] = popped[child] + finish[link[child]]
        edges = sorted((s * 256 + b, t) for s, own in enumerate(children) for b, t in own.items())
        keys, targets = np.array(edges, np.int64).T
        return cls(keys.copy(), targets.astype(np.int32), *(np.array(x, np.int32) for x in (link, popped, finish)))

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Pieces of the words at these byte ranges."""
        state = np.full(len(start), self.targets[np.searchsorted(self.keys, WORD_START)], np.int64)
        pieces, place = np.zeros(len(start), np.int64), start.copy()
        live = np.flatnonzero(place < end)
        while len(live):
            wanted = state[live] * 256 + data[place[live]]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            on = self.keys[at] == wanted
            moved, stuck = live[on], live[~on]
            state[moved] = self.targets[at[on]]
            place[moved] += 1
            pieces[stuck] += self.popped[state[stuck]]
            state[stuck] = self.link[state[stuck]]
            live = live[place[live] < end[live]]
        return pieces + self.finish[state]


def token_counts(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Words and word pieces of every text.

    ``docs`` has doc_id and text (null: empty); words are runs of non-blank
    characters. Returns doc_id, n_words and n_tokens, one row for each input row.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter.build(pieces))   # as large as the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = words_of(block)
            # Equal words are counted once; the words' own hashes ignore case, which pieces do not.
            spelling = RangeHash(block.data)(words.start, words.end)
            _, first, same = np.unique(spelling, return_index=True, return_inverse=True)
            per_word = counter.value.count(block.data, words.start[first], words.end[first])[same]
            upto = np.concatenate([[0], np.cumsum(per_word)])
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(upto[words.first]))],
                ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark, base_dir: str) -> DataFrame:
    """Greedy piece counts of all documents over the byte-level vocabulary found through TOKENIZER_DIR."""
    return token_counts(documents(spark, base_dir), byte_pieces(tokenizer_file()))
