"""Grouping spelling variants: words that differ by one character, led by the most frequent.

Near words are found with suffix-rank intervals (an FM-index) by a search scheme for one error.
One error leaves one half of a word as it is, so each half in turn is matched exactly, and the
search goes on across the other half allowing one inserted, deleted or replaced character.  The
index is bidirectional: one side reads words from the right, the other, over reversed words, from
the left.

The vocabulary is dealt to blocks of bounded size by the first characters of its words, and once
more by the last ones: two near words agree in one of these, so they meet in a block.  Characters
that very many words begin or end with get several blocks, and their words search all of these.

Null words, and words that are too short or too rare, take no part.  Repeated rows are counted as
occurrences.  Characters are code points and compare exactly, case included.  An empty table gives
an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.common import stored

LEAST_LENGTH = 6
LEAST_COUNT = 5
LEAST_RATIO = 5  # a variant's form is at least so many times as frequent
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_CHARACTERS = 200_000
QUERIES_AT_ONCE = 5_000
DELIMITER = 0


def words_of(documents: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``(doc_id, word)`` of every run of ``least_length`` Latin letters or more, A to Z in lower
    case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", UPPER, LOWER).alias("word"))


class WordIndex:
    """Ranks of all suffixes of distinct, sorted words.

    Each word is a ring that starts with a delimiter, which sorts before all characters.  The
    suffixes that start with a given string have neighbouring ranks, and ``extend`` gives the
    ranks after one more character in front.  Suffixes that start with a delimiter are whole
    words, so their ranks are the words' places.
    """

    def __init__(self, words: list[str]):
        lengths = np.array([len(w) + 1 for w in words])
        text = np.frombuffer("".join("\0" + w for w in words).encode("utf-32-le", "surrogatepass"), "<u4")
        self.alphabet, symbols = np.unique(text, return_inverse=True)
        starts = np.cumsum(lengths) - lengths
        following = np.arange(1, len(text) + 1)
        following[starts + lengths - 1] = starts
        preceding = np.empty_like(following)
        preceding[following] = np.arange(len(text))
        # Ranks by the first characters, then by twice as many, until all differ.
        rank, ahead = symbols.astype(np.int64), following
        while rank.max() + 1 < len(text):
            rank = np.unique(rank * len(text) + rank[ahead], return_inverse=True)[1]
            ahead = ahead[ahead]
        by_rank = np.argsort(rank)
        self.size = len(text)
        self.before = symbols[preceding[by_rank]].astype(np.int64)  # the character before each suffix
        self.steps = np.sort(self.before * (self.size + 1) + np.arange(self.size))

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """The alphabet's number of each character; one past the last if it has none."""
        at = np.searchsorted(self.alphabet, codes)
        known = self.alphabet[at.clip(max=len(self.alphabet) - 1)] == codes
        return np.where(known, at, len(self.alphabet))

    def extend(self, symbol, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that start with ``symbol`` and go on as those of ``[low, high)``."""
        first = np.asarray(symbol, np.int64) * (self.size + 1)
        return np.searchsorted(self.steps, first + low), np.searchsorted(self.steps, first + high)

    def in_front(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(interval, symbol)`` for each character that may stand before each interval."""
        width, letters = high - low, len(self.alphabet)
        wide, narrow = np.flatnonzero(width > letters), np.flatnonzero(width <= letters)
        every = np.repeat(narrow, width[narrow])
        place = np.arange(len(every)) - np.repeat(np.cumsum(width[narrow]) - width[narrow], width[narrow])
        found = np.unique(every * letters + self.before[low[every] + place])
        of = np.concatenate([found // letters, np.repeat(wide, letters)])
        symbol = np.concatenate([found % letters, np.tile(np.arange(letters), len(wide))])
        return of[symbol != DELIMITER], symbol[symbol != DELIMITER]

    def near(self, queries: list[str], open_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(query, word)`` places of all words that differ from a query by one character within,
        or at the end of, its first ``open_lengths`` characters and agree in the others."""
        lengths = np.array([len(q) for q in queries])
        text = self.symbols(np.frombuffer("".join(queries).encode("utf-32-le", "surrogatepass"), "<u4"))
        starts = np.cumsum(lengths) - lengths

        def match(query, left, low, high, until):
            """Go on exactly until ``until`` characters are left, dropping what matches nothing."""
            done = []
            while len(query):
                ready = left == until[query]
                done.append((query[ready], left[ready], low[ready], high[ready]))
                query, left, low, high = (x[~ready] for x in (query, left, low, high))
                low, high = self.extend(text[starts[query] + left - 1], low, high)
                some = low < high
                query, left, low, high = query[some], left[some] - 1, low[some], high[some]
            return [np.concatenate(x) for x in zip(*done)] if done else [query, left, low, high]

        n_words = int(np.count_nonzero(self.before == DELIMITER))
        every = np.arange(len(queries))
        state = match(every, lengths, np.zeros_like(every), np.full_like(every, n_words), open_lengths)
        changed = []
        while len(state[0]):
            query, left, low, high = state
            of, symbol = self.in_front(low, high)
            low_1, high_1 = self.extend(symbol, low[of], high[of])
            some = low_1 < high_1
            of, symbol, low_1, high_1 = of[some], symbol[some], low_1[some], high_1[some]
            changed.append((query[of], left[of], low_1, high_1))  # the word has one more
            more = left > 0
            changed.append((query[more], left[more] - 1, low[more], high[more]))  # or one less
            own = text[starts[query[of]] + np.maximum(left[of] - 1, 0)]
            other = (left[of] > 0) & (symbol != own)  # or another one
            changed.append((query[of[other]], left[of[other]] - 1, low_1[other], high_1[other]))
            same = (left[of] > 0) & (symbol == own)
            state = query[of[same]], left[of[same]] - 1, low_1[same], high_1[same]
        if not changed:
            return every[:0], every[:0]
        query, _, low, high = match(*[np.concatenate(x) for x in zip(*changed)], np.zeros_like(lengths))
        low, high = self.extend(DELIMITER, low, high)
        found = np.unique(query[low < high] * n_words + low[low < high])
        return found // n_words, found % n_words


def search_block(queries: pd.DataFrame, words: pd.DataFrame, reverse: bool) -> pd.DataFrame:
    """Each query of a block with the number of its near words there and the most frequent one."""
    turn = (lambda w: w[::-1]) if reverse else (lambda w: w)
    words = words.assign(read=words["word"].map(turn)).sort_values("read", ignore_index=True)
    index = WordIndex(words["read"].tolist())
    names, counts = words["word"].to_numpy(object), words["n"].to_numpy()
    asked = queries["word"].to_numpy(object)
    length = np.array([len(w) for w in asked])
    half = length // 2
    pairs = []
    for at in range(0, len(asked), QUERIES_AT_ONCE):
        part = slice(at, at + QUERIES_AT_ONCE)
        query, word = index.near([turn(w) for w in asked[part]], (length - half if reverse else half)[part])
        pairs.append((query + at, word))
    query, word = (np.concatenate(x) for x in zip(*pairs))
    if not reverse:
        # Words with the same first half were found from the other side.
        new = np.array([not names[w].startswith(asked[q][:half[q]]) for q, w in zip(query, word)], bool)
        query, word = query[new], word[new]
    place = np.empty(len(names), np.int64)
    place[np.argsort(names)] = np.arange(len(names))
    order = np.lexsort((place[word], -counts[word], query))
    query, word = query[order], word[order]
    which, first, n_near = np.unique(query, return_index=True, return_counts=True)
    return pd.DataFrame({"word": asked[which], "n_near": n_near, "form": names[word[first]],
                         "form_n": counts[word[first]]})


def near_words(vocabulary: DataFrame, key_length: int = LEAST_LENGTH // 2) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word (``form``, ``form_n``) of the words of
    ``vocabulary`` (``word``, ``n``; distinct, of twice ``key_length`` or more) that have any, in up
    to two parts: near words with the same first half, and the others."""
    ends = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), key.alias("key")) for side, key in (
        (True, F.substring("word", 1, key_length)), (False, F.expr(f"right(word, {key_length})")))]))
    words = vocabulary.select("word", "n", ends.alias("end")).select("word", "n", "end.*")
    # At most two rows for each string of key_length letters.
    sizes = stored(words.groupBy("side", "key").agg(F.sum(F.length("word") + 1).alias("size")), "word-ends")
    blocks = (sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK_CHARACTERS + 1
    parts = F.ceil(F.col("size") / BLOCK_CHARACTERS).cast("int")
    words = (words.join(sizes, ["side", "key"]).withColumn("parts", parts)
             .withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")

    def dealt(query_part: str, word_part: str) -> DataFrame:
        block = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("key"), F.lit(blocks))).otherwise(
            F.xxhash64("key", query_part, word_part))
        return (words.select("*", others)
                .select("side", block, F.col("parts") == 1, "word", "n")
                .toDF("side", "block", "whole", "word", "n").groupBy("side", "block", "whole"))

    def search(key: tuple, queries: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = search_block(queries, there, bool(key[0])) if len(queries) and len(there) else []
        return found if len(found) else pd.DataFrame()

    return dealt("own", "other").cogroup(dealt("other", "own")).applyInPandas(
        search, "word string, n_near long, form string, form_n long")


def with_roots(links: DataFrame, most: int, ratio: int = LEAST_RATIO,
               least_count: int = LEAST_COUNT) -> DataFrame:
    """``links`` (``word``, ``form``) with ``root``, the last form that links lead to.

    Counts grow by ``ratio`` with every link and end at ``most``, which bounds the steps; each
    round doubles how far a root is followed.
    """
    roots = stored(links.select("word", F.col("form").alias("root")), "spelling-roots")
    longest = max(1.0, math.log(max(most, 1) / least_count, ratio) + 1)
    for _ in range(math.ceil(math.log2(longest))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return roots


def group_variants(occurrences: DataFrame, least_length: int = LEAST_LENGTH,
                   least_count: int = LEAST_COUNT, ratio: int = LEAST_RATIO) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every word of at least
    ``least_length`` characters that column ``word`` of ``occurrences`` holds ``least_count`` times.

    A word's form is its most frequent near word (the smaller on ties), if that is at least
    ``ratio`` times as frequent; its root is the last form that forms lead to, or the word itself.
    """
    vocabulary = stored(
        occurrences.filter(F.length("word") >= least_length).groupBy("word")
        .agg(F.count("*").alias("n")).filter(F.col("n") >= least_count), "vocabulary")
    # Largest count first, then the smaller word.
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = (near_words(vocabulary, least_length // 2).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), best.alias("best")))
    led = F.col("form_n") >= ratio * F.col("n")
    words = stored(
        vocabulary.join(near, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
        .select("word", "n", "n_near", F.when(led, F.col("form")).alias("form"),
                F.when(led, F.col("form_n")).alias("form_n")), "spelling-forms")
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    roots = with_roots(words.filter("form is not null"), most, ratio, least_count)
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
