"""Counting the tokens of a unigram tokenizer without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text.  Dynamic
programming carries, for each position, only the best score and its number of
pieces.  Between equal scores the path whose last piece starts earliest wins,
as it does in the tokenizer, which keeps the first of equal candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Stretches of text whose counts a task remembers.
REMEMBERED = 400_000


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model; control and byte pieces are left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return {model.id_to_piece(i): model.get_score(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


class UnigramCounter:
    """Token counts for a vocabulary whose unknown characters become one token per UTF-8 byte.

    Texts are cut before every space that follows another character, since no
    piece crosses such a place; a vocabulary with pieces that do is refused.
    Scores add up from the start of each stretch.
    """

    def __init__(self, pieces: Mapping[str, float]):
        if crossing := [p for p in pieces if re.search(f"[^{SPACE}]{SPACE}", p)]:
            raise ValueError(f"pieces with a space after other characters: {crossing[:3]}")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.singles = {p for p in pieces if len(p) == 1}
        self.known: dict[str, int] = {}

    def stretch(self, text: str) -> int:
        """Tokens of a text that is handled as a whole, spaces written as ``SPACE``."""
        singles, worst = self.singles, float("-inf")
        best, count = [0.0] + [worst] * len(text), [0] * (len(text) + 1)
        at = 0  # the position whose pieces are being compared

        def close(upto: int) -> None:
            """An unknown character competes last, and only where no piece is that character."""
            for end in range(max(at, 1), upto):
                char = text[end - 1]
                if char not in singles and best[end - 1] + self.unknown > best[end]:
                    best[end] = best[end - 1] + self.unknown
                    count[end] = count[end - 1] + len(char.encode("utf-8", "surrogatepass"))

        for last, (length, score) in self.automaton.iter(text):
            end = last + 1
            if end > at:
                close(end)
                at = end
            # Longer pieces come first, and a later one must be better to win.
            if best[end - length] + score > best[end]:
                best[end] = best[end - length] + score
                count[end] = count[end - length] + 1
        close(len(text) + 1)
        return count[-1]

    def count(self, text: str | None) -> int:
        """Tokens of ``text``, to which the tokenizer adds a space in front; none if it is null or empty."""
        if not text:
            return 0
        known, total = self.known, 0
        words = text.split(" ")
        if "" in words:
            words = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
        elif SPACE in text:
            return self.stretch(SPACE + text.replace(" ", SPACE))
        else:
            words = [SPACE + w for w in words]
        for word in words:
            n = known.get(word)
            if n is None:
                n = self.stretch(word)
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(word) < 100:
                    known[word] = n
            total += n
        return total


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for every row of ``docs`` (``doc_id`` and ``text``).

    ``model_file`` is a SentencePiece model on the machine that plans the job;
    its pieces travel to the tasks, whose number does not matter.  Null and
    empty texts have no tokens.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = UnigramCounter(pieces.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_tokens": [counter.count(t) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(count, "doc_id long, n_tokens long")
