"""Find stretches of a text that repeat themselves word by word, as loops of a broken template or of a
generating model do, and collapse them to their first period.

Words that equal the word some *lag* before form a diagonal, and a long one is a run with that lag as its
period. Diagonals are followed from left to right: every word looks up its latest earlier occurrence,
adds to the match length of that lag, and a diagonal that ends long enough gives a run. A frequent word
has too many earlier occurrences to follow them all, and the latest is not always one period back. So
longer periods are followed on longer stretches: within a run, the latest earlier occurrence of at least
one period's words lies exactly one period back. Stretches double in length until four periods no longer
fit the text, and only those whose halves both occur again are kept, which are few in ordinary prose.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def diagonals(at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last index of every stretch of neighbouring places ``at`` with one positive lag."""
    goes_on = (np.diff(lag) == 0) & (np.diff(at) == 1)
    first = np.flatnonzero((lag > 0) & np.concatenate(([True], ~goes_on)))
    last = np.flatnonzero((lag > 0) & np.concatenate((~goes_on, [True])))
    return first, last


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run in a sequence of word numbers, by start and
    period. ``least_periods`` is 3 or more."""
    n, size = len(words), 1
    at, name = np.arange(n), words
    found = [np.zeros((0, 3), np.int64)]
    while len(at) and (size // 2 + 1) * least_periods <= n:
        order = np.argsort(name, kind="stable")
        same = np.diff(name[order]) == 0
        lag = np.zeros(len(at), np.int64)
        lag[order[1:]] = np.where(same, np.diff(at[order]), 0)
        lag[(lag * 2 <= size) | (lag > size)] = 0  # followed on stretches of another length
        first, last = diagonals(at, lag)
        period = lag[first]
        found.append(np.column_stack((at[first] - period, at[last] - at[first] + size + period, period)))
        # Stretches of twice the length, of two that each occur elsewhere too.
        again = np.zeros(len(at), bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        numbered = np.full(n + size, -1)
        numbered[at[order]] = np.where(again[order], np.concatenate(([0], np.cumsum(~same))), -1)
        at = at[again]
        at = at[numbered[at + size] >= 0]
        name = numbered[at] * n + numbered[at + size]
        size *= 2
    runs = np.concatenate(found)
    runs = runs[(runs[:, 1] >= least_words) & (runs[:, 1] >= least_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def is_kept(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words are left when every run shrinks to its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row. A run is a stretch of words, as long as
    can be, in which words ``period`` apart are equal; ``period`` is its smallest. It has at least
    ``least_words`` words and ``least_periods`` periods (3 or more). ``start`` counts words from 0.
    ``collapsed`` holds the words that lie in no run after its first period, with single blanks.

    Words are what ASCII white space separates, and upper case differs from lower case. A null text
    counts as empty: no runs, and an empty ``collapsed``. Repeated rows stay repeated; other columns
    are ignored."""
    if least_periods < 3:
        raise ValueError("runs need at least three periods")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ["start", "length", "period"]
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").split()
                numbers = defaultdict(count().__next__)
                runs.append(find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), least_words, least_periods))
                if len(runs[-1]):
                    words = [words[i] for i in np.flatnonzero(is_kept(len(words), runs[-1]))]
                collapsed.append(b" ".join(words))
            flat = np.concatenate([np.zeros((0, 3), np.int64), *runs])
            listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields))
            yield pa.record_batch([batch.column("doc_id"), listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, FOUND)


def longest_run(runs: Column) -> Column:
    """The longest of a document's runs, of equal ones the first, then that with the smallest period;
    null if there is none."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    return F.when(best.isNotNull(), F.struct((-best.start).alias("start"), best.length.alias("length"), (-best.period).alias("period")))
