"""Token counts of whole texts under a vocabulary of scored pieces.

The best segmentation has the largest sum of scores.  An automaton lists the
pieces that end at each character; for every prefix only the best score and
the number of its tokens are carried on, never the tokens.  Of equal scores the
one with the longer last piece counts, as in unigram tokenizers.  A character
without a piece costs 10 more than the worst piece and counts as its bytes.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from ratingflow.llm.batches import map_batches, schema_with, slices

_BLANK = "\u2581"  # stands for a blank in piece vocabularies
_UNKNOWN_COST = 10


def scored_pieces(model_file: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece file and their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]


class TokenCounter:
    def __init__(self, pieces: list[tuple[str, float]], cache_size: int = 400_000):
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(score for _, score in pieces) - _UNKNOWN_COST
        # pieces have blanks at their start only, so a word with the blanks before it can be counted by itself
        if any(_BLANK in piece.lstrip(_BLANK) for piece, _ in pieces):
            raise ValueError("a piece goes on after a blank")
        self._words = regex.compile(f"{_BLANK}*[^{_BLANK}]+|{_BLANK}+")
        self._known: dict[str, int] = {}
        self._cache_size = cache_size

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for null or empty."""
        if not text:
            return 0
        known, total = self._known, 0
        for word in self._words.findall(_BLANK + text.replace(" ", _BLANK)):
            n = known.get(word)
            if n is None:
                if len(known) >= self._cache_size:
                    known.clear()
                n = self.count_word(word)
                if len(word) < 64:
                    known[word] = n
            total += n
        return total

    def count_word(self, text: str) -> int:
        size = len(text)
        score, tokens = [0.0] * (size + 1), [0] * (size + 1)
        done = 0  # prefixes up to here have their score

        def unknown(end: int) -> None:
            score[end] = score[end - 1] + self._unknown
            tokens[end] = tokens[end - 1] + len(text[end - 1].encode("utf-8", "replace"))

        single = False  # whether the last character is a piece itself
        best = None
        for end, (length, own) in self._automaton.iter(text):
            end += 1
            if end != done:
                if done and not single and (best is None or score[done - 1] + self._unknown > best):
                    unknown(done)
                for gap in range(done + 1, end):
                    unknown(gap)
                done, single, best = end, False, None
            total = score[end - length] + own
            if best is None or total > best:
                best = score[end] = total
                tokens[end] = tokens[end - length] + 1
            single |= length == 1
        if done and not single and (best is None or score[done - 1] + self._unknown > best):
            unknown(done)
        for gap in range(done + 1, size + 1):
            unknown(gap)
        return tokens[size]


_counters: dict[int, TokenCounter] = {}


def count_tokens(df: DataFrame, model_file: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """``df`` with its text replaced by the number of tokens in the whole text.

    ``model_file`` is read where this function is called.  A null or empty
    text has no tokens.
    """
    pieces = df.sparkSession.sparkContext.broadcast(scored_pieces(model_file))
    kept = [c for c in df.columns if c not in (text, count)]

    def run(batches):
        key = hash(tuple(pieces.value))
        if key not in _counters:
            _counters.clear()
            _counters[key] = TokenCounter(pieces.value)
        counter = _counters[key]
        for part in slices(batches, "_text"):
            counts = [counter.count(t) for t in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(counts, pa.int64())], [*kept, count])

    return map_batches(df.select(*kept, df[text].alias("_text")), run, schema_with(df.select(*kept), f"`{count}` bigint"))
