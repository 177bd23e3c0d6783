"""Token counts under a unigram model, with the work shared between words.

The most probable split of a word into vocabulary pieces follows from the best
splits of its prefixes.  New words are taken in order, which is a walk through
their trie: a prefix that many of them share is scored once.
"""

from __future__ import annotations

import base64
import math
import os
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.bpe import PRE_TOKEN

# Space for the words that a worker knows before it starts anew.
REMEMBERED_BYTES = 100 << 20

# Texts whose new words are learnt together hold about this much.
BYTES_AT_ONCE = 2 << 20

# Shift in the rank-frequency law of words.
ZIPF_SHIFT = 2.7


def piece_scores(path: str) -> dict[bytes, float]:
    """Log-probability of each piece of a rank file (base64 token and rank on each line).

    Such files list pieces from frequent to rare, so a piece's probability is
    taken to fall with its rank by the rank-frequency law of natural language.
    """
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    total = math.log(sum(1 / (rank + ZIPF_SHIFT) for rank in ranks.values()))
    return {piece: -math.log(rank + ZIPF_SHIFT) - total for piece, rank in ranks.items()}


class WordCounts(dict):
    """Number of pieces in the most probable split of a word, for any word asked for.

    Of equally probable splits, one with the fewest pieces counts.
    """

    def __init__(self, scores: dict[bytes, float]):
        super().__init__()
        # The ends of pieces are known too, so that the search for a word's last piece stops where none can begin.
        self.ends = {piece[i:]: -math.inf for piece in scores for i in range(1, len(piece))} | scores
        self.held = 0

    def learn(self, words: Iterable[str]) -> None:
        """Count the pieces of those ``words`` that are not known yet."""
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        ends, before = self.ends, b""
        best, pieces = [0.0], [0]  # of each prefix: score and number of pieces
        for word in sorted(set(words).difference(self)):
            text, shared = word.encode(), 0
            for old, new in zip(before, text):
                if old != new:
                    break
                shared += 1
            del best[shared + 1 :], pieces[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                top, fewest = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    score = ends.get(text[start:end])
                    if score is None:
                        break
                    score += best[start]
                    if score > top or (score == top and pieces[start] < fewest):
                        top, fewest = score, pieces[start]
                best.append(top)
                pieces.append(fewest + 1)
            if best[-1] == -math.inf:
                raise ValueError(f"the vocabulary has no pieces for {word!r}")
            self[word] = pieces[-1]
            self.held += sys.getsizeof(word) + 100
            before = text

    def __missing__(self, word: str) -> int:
        self.learn([word])
        return self[word]


_counts: dict[str, WordCounts] = {}


def count_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row and its whole text.

    Words are the pre-tokens of byte-level tokenizers, white space included,
    so every byte is counted.  Null and empty texts have no tokens; repeated
    rows and null identifiers come through as they are.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _counts:
            _counts[name] = WordCounts(piece_scores(SparkFiles.get(name)))
        counts = _counts[name]
        for batch in batches:
            n_words, n_tokens = [], []
            read = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0), dtype="int64")
            for _, some in groupby(zip(read // BYTES_AT_ONCE, batch.column(1)), itemgetter(0)):
                texts = [PRE_TOKEN.findall(text.as_py() or "") for _, text in some]
                counts.learn(chain.from_iterable(texts))
                n_words += map(len, texts)
                n_tokens += [sum(map(counts.__getitem__, words)) for words in texts]
            columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
