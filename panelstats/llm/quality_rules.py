"""Judge texts by rules that vote or abstain, weighted by how accurate each proves to be.

No single rule decides. Each looks at one property of a text and votes for it,
votes against it, or abstains. How often the rules agree, over all documents,
tells how accurate each is: expectation-maximisation estimates, without any
labels, the share of good texts and each rule's votes on good and on bad ones.
The judgement is the posterior probability that a text is good.

Rules see a document's own statistics only, so one pass over the texts gives
all votes; the estimation needs only the number of documents per combination
of votes. Where two rules look at one fault in different ways, their agreement
is what tells the fault from chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.wordhash import SPACES, WordHasher, repeated, runs, shingles
from panelstats.sources.storage import materialize

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_symbol_words", "n_upper", "n_marks", "n_digits", "n_lines", "n_distinct_words",
)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_MARKS = np.isin(np.arange(256), list(b"!?@^~=_+\\/{}[]"))
_DIGITS = np.isin(np.arange(256), range(ord("0"), ord("9") + 1))
_STARTS = ~SPACES & ((np.arange(256) & 0xC0) != 0x80)  # the first byte of each character in a word
_LINE_END = np.arange(256) == 0x0A


def _counts(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set in each stretch that `ends` closes."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[ends], prepend=0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and, per whole text, the counts named in STATISTICS; a null text counts as empty.

    Words are runs of bytes other than space and tab to carriage return.
    `n_repeat_words` counts the words inside three-word windows that occur
    twice or more in the text, `n_dup_lines` the lines with a word that equal
    an earlier line.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, lines_of = WordHasher(), WordHasher(spaces=_LINE_END)
        for batch in batches:
            for begin, stop, data, ends in runs(batch.column("text")):
                words, word_starts = words_of.pieces(data)
                word_ends = np.searchsorted(word_starts, ends)
                windows, window_ends = shingles(words, word_ends, 3)
                twice, _ = repeated(windows, window_ends)
                covered = np.zeros(len(words) + 3, bool)
                sizes, window_sizes = np.diff(word_ends, prepend=0), np.diff(window_ends, prepend=0)
                first = np.flatnonzero(twice)
                first += np.repeat((word_ends - sizes) - (window_ends - window_sizes), window_sizes)[first]
                for k in range(3):
                    covered[first + k] = True
                lines, line_starts = lines_of.pieces(data)
                word_at = np.concatenate([[0], np.cumsum(_STARTS[data])])
                with_word = np.diff(word_at[np.append(line_starts, len(data))]) > 0
                lines, line_starts = lines[with_word], line_starts[with_word]
                line_ends = np.searchsorted(line_starts, ends)
                _, later = repeated(lines, line_ends)
                _, seen = repeated(words, word_ends)
                symbol_at = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
                with_symbol = np.diff(symbol_at[np.append(word_starts, len(data))]) > 0
                columns = (
                    sizes, _counts(_STARTS[data], ends), _counts(_SYMBOLS[data], ends), _counts(later, line_ends),
                    _counts(covered, word_ends), _counts(with_symbol, word_ends), _counts(_UPPER[data], ends),
                    _counts(_MARKS[data], ends), _counts(_DIGITS[data], ends), np.diff(line_ends, prepend=0), sizes - _counts(seen, word_ends),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, stop - begin), *(pa.array(c.astype(np.int64)) for c in columns)],
                    ["doc_id", *STATISTICS],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in STATISTICS)
    return docs.select("doc_id", "text").mapInArrow(measure, schema)


@dataclass(frozen=True)
class Rule:
    """Votes against a text where `bad` holds, for it where `good` holds, and else abstains."""

    name: str
    bad: str
    good: str


#: Shares are of the characters in words, of words, or of lines.
RULES = (
    Rule("symbols", "n_symbols > 0.05 * word_chars", "n_symbols < 0.01 * word_chars"),
    Rule("symbols a word", "n_symbols > 0.4 * n_words", "n_symbols < 0.05 * n_words"),
    Rule("words with symbols", "n_symbol_words > 0.3 * n_words", "n_symbol_words < 0.05 * n_words"),
    Rule("capitals", "n_upper > 0.4 * word_chars", "n_upper < 0.12 * word_chars"),
    Rule("marks", "n_marks > 0.06 * word_chars", "n_marks < 0.02 * word_chars"),
    Rule("repeated phrases", "n_repeat_words > 0.45 * n_words", "n_repeat_words < 0.1 * n_words"),
    Rule("repeated lines", "n_dup_lines > 0.5 * n_lines", "n_lines > 1 and n_dup_lines < 0.1 * n_lines"),
    Rule("variety", "n_words >= 50 and n_distinct_words < 0.1 * n_words", "n_distinct_words > 0.4 * n_words"),
    Rule("word length", "word_chars < 2.5 * n_words or word_chars > 14 * n_words", "word_chars between 3.5 * n_words and 9 * n_words"),
    Rule("digits", "n_digits > 0.2 * word_chars", "n_digits < 0.05 * word_chars"),
)


def votes(rules: tuple[Rule, ...]) -> Column:
    """The votes as a text of one character a rule: `-`, `+`, or `0` for an abstention."""
    return F.concat(*(F.expr(f"case when {r.bad} then '-' when {r.good} then '+' else '0' end") for r in rules))


def good_probability(patterns: list[str], counts: np.ndarray, rounds: int = 200, prior: float = 0.9) -> np.ndarray:
    """The probability that a text is good, for each combination of votes.

    Expectation-maximisation for two classes with independent votes. It starts
    from the share of rules that vote against a text, and counts one unseen
    text of each class and vote, so that no vote is ever impossible.
    """
    if not patterns:
        return np.zeros(0)
    cast = np.array([[[v == kind for kind in "-0+"] for v in p] for p in patterns], float)
    against, speaking = cast[:, :, 0].sum(1), np.maximum(1, cast[:, :, 0].sum(1) + cast[:, :, 2].sum(1))
    good = np.clip(1 - 2 * against / speaking, 0.02, 0.98)
    for _ in range(rounds):
        scores = []
        for weight, share in ((good * counts, prior), ((1 - good) * counts, 1 - prior)):
            seen = np.einsum("p,prv->rv", weight, cast) + 1
            odds = np.log(seen / seen.sum(1, keepdims=True))
            scores.append(np.log((weight.sum() + 10 * share) / (counts.sum() + 10)) + np.einsum("prv,rv->p", cast, odds))
        new = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """One row per document: its statistics, `votes`, `good` (probability), `base_failed` and `kept`.

    A text of under 50 words, or one where more than half of the words stand
    in repeated windows, fails the base rules and is never kept; a null or
    empty text is one of these. Others are kept if `good` reaches `threshold`.
    Repeated rows are judged each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    measured = materialize(text_statistics(docs), "quality_rules").withColumn("votes", votes(rules))
    measured = measured.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    seen = measured.groupBy("votes").count().collect()  # 3 to the power of the rules at most
    patterns = [r["votes"] for r in seen]
    chances = good_probability(patterns, np.array([r["count"] for r in seen], float))
    table = spark.createDataFrame(list(zip(patterns, map(float, chances))), "votes string, good double")
    return measured.join(F.broadcast(table), "votes").withColumn(
        "kept", ~F.col("base_failed") & (F.col("good") >= threshold)
    )
