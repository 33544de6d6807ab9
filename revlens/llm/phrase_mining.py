"""Collocations: phrases of two to four words that occur together more often than apart.

Mining follows the partition scheme for frequent sets. The corpus is dealt into ``SHARDS``
shards; a phrase that reaches the support in the corpus reaches its share of it in at least one
shard. So every shard is mined at that lowered support, first for word pairs, then for longer
phrases all of whose pairs were frequent somewhere. The frequent phrases of all shards are the
candidates, and one more pass counts them over the whole corpus, word by word.

Mining knows phrases by 64-bit hashes and passes the frequent ones on as bits of a table of fixed
size. Hashes that meet, or a crowded table, only add candidates; the last pass drops them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.storage import cut_lineage

SHARDS = 8
LONGEST = 4  # words in a phrase
TABLE_BITS = 27  # the table of frequent phrases has 2 ** 27 bits, 16 MB
_ROW_BITS = 15  # of them in one row while the table is put together
STRETCH = 2_000_000  # words, and distinct words, that a task counts at a time
SCALE = 2_000_000  # score of a phrase whose parts never occur apart, times two

_BREAK = b"\xff"  # a byte that UTF-8 never has
_FOLD = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 10
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Stretch:
    """Words of consecutive texts of one language, as numbers; 0 parts two pieces."""

    def __init__(self, lang: str):
        self.lang, self.known, self.parts = lang, {_BREAK: 0}, []

    def add(self, text: str) -> int:
        """Take a text in; returns how many places and new words it brought."""
        words = text.encode().translate(_FOLD).replace(_BREAK, b" \xff ").split() + [_BREAK]
        known, before = self.known, len(self.known)
        for word in set(words).difference(known):
            known[word] = len(known)
        self.parts.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        return len(words) + len(known) - before

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        """The words' numbers in order, and their hashes, which differ between languages."""
        seed, ids = xxhash.xxh32_intdigest(self.lang), np.concatenate(self.parts)
        codes = np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in self.known), np.uint64, len(self.known))
        return ids, codes[ids]


def _stretches(batches: Iterable[pd.DataFrame]) -> Iterator[Stretch]:
    by_lang: dict[str, Stretch] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in by_lang:
                by_lang[lang] = Stretch(lang)
            size += by_lang[lang].add(text)
            if size > STRETCH:
                yield from by_lang.values()
                by_lang, size = {}, 0
    yield from by_lang.values()


def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each place."""
    size = max(codes.size - length + 1, 0)
    mixed = codes[:size].copy()
    for place in range(1, length):
        mixed *= _FACTOR
        mixed ^= mixed >> np.uint64(29)
        mixed += codes[place : place + size]
    return mixed


def _whole(ids: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` words that start at each place lie in one piece."""
    size = max(ids.size - length + 1, 0)
    return np.logical_and.reduce([ids[place : place + size] > 0 for place in range(length)])


def _bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _FACTOR) >> np.uint64(64 - TABLE_BITS)


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = _bits(hashes)
    return (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _all_pairs(frequent: np.ndarray, length: int) -> np.ndarray:
    """Whether every pair within the ``length`` words that start at each place is frequent."""
    size = max(frequent.size - length + 2, 0)
    return np.logical_and.reduce([frequent[place : place + size] for place in range(length - 1)])


def _mine(texts: DataFrame, lengths: tuple[int, ...], support: int, pairs: Broadcast | None = None) -> DataFrame:
    """Hashes of the phrases of these lengths that some shard has often enough."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId() % SHARDS
        for stretch in _stretches(batches):
            ids, codes = stretch.read()
            frequent = _marked(pairs.value, _hashes(codes, 2)) if pairs else None
            for length in lengths:
                places = _whole(ids, length)
                if pairs:
                    places &= _all_pairs(frequent, length)
                found, times = np.unique(_hashes(codes, length)[places], return_counts=True)
                yield pd.DataFrame({"shard": shard, "phrase": found.view(np.int64), "times": times})

    counts = texts.mapInPandas(count, "shard int, phrase long, times long").groupBy("shard", "phrase")
    return counts.agg(F.sum("times").alias("times")).where(F.col("times") * SHARDS >= support).select("phrase")


def _frequent_table(phrases: DataFrame) -> Broadcast:
    """A bit for each hash in ``phrases``: 2 ** TABLE_BITS bits, however many hashes there are."""

    @F.pandas_udf("int")
    def bit(hashes: pd.Series) -> pd.Series:
        return pd.Series(_bits(hashes.to_numpy().view(np.uint64)).astype(np.int32))

    @F.pandas_udf("binary")
    def pack(rows: pd.Series) -> pd.Series:
        def one(places: np.ndarray) -> bytes:
            row = np.zeros(1 << _ROW_BITS, np.uint8)
            row[places] = 1
            return np.packbits(row, bitorder="little").tobytes()

        return rows.map(one)

    bits = phrases.select(bit("phrase").alias("bit")).distinct()
    rows = bits.groupBy(F.shiftright("bit", _ROW_BITS).alias("row")).agg(
        F.collect_list(F.col("bit").bitwiseAND((1 << _ROW_BITS) - 1)).alias("places")
    )
    table = np.zeros((1 << TABLE_BITS - _ROW_BITS, 1 << _ROW_BITS - 3), np.uint8)
    for row, packed in rows.select("row", pack("places")).collect():
        table[row] = np.frombuffer(packed, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(table.ravel())


def _count(texts: DataFrame, support: int, candidates: Broadcast) -> DataFrame:
    """Exact counts of the words and candidates that reach the support.

    Returns lang, size (in words), phrase and a (its count). The row of size 0 has the number of
    all words of the language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for stretch in _stretches(batches):
            ids, codes = stretch.read()
            words = [word.decode("utf-8", "replace") for word in stretch.known]  # the break is no UTF-8
            yield pd.DataFrame({"lang": stretch.lang, "size": 0, "phrase": "", "a": [np.count_nonzero(ids)]})
            times = np.bincount(ids)
            yield pd.DataFrame({"lang": stretch.lang, "size": 1, "phrase": pd.Series(words[1:], dtype=object), "a": times[1:]})
            group = ids  # number of the phrase that starts at each place; 0 for none
            for size in range(2, LONGEST + 1):
                marked = _whole(ids, size) & _marked(candidates.value, _hashes(codes, size))
                places = np.flatnonzero(marked & (group[: marked.size] > 0))
                pairs = group[places] << 32 | ids[places + size - 1]
                _, first, number, times = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
                group = np.zeros(marked.size, np.int64)
                group[places] = number + 1
                parts = ids[places[first][:, None] + np.arange(size)].tolist()
                phrases = [" ".join([words[i] for i in part]) for part in parts]
                yield pd.DataFrame({"lang": stretch.lang, "size": size, "phrase": pd.Series(phrases, dtype=object), "a": times})

    counts = texts.mapInPandas(count, "lang string, size int, phrase string, a long").groupBy("lang", "size", "phrase")
    return counts.agg(F.sum("a").alias("a")).where((F.col("a") >= support) | (F.col("size") == 0))


def _weakest_cut(counts: DataFrame) -> DataFrame:
    """Each phrase with its parts' counts (l, r) and score at the cut where it holds least."""
    part = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    cuts = counts.where("size > 1").withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumns(
        {"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - size)")}
    )
    cuts = cuts.join(part.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"])
    cuts = cuts.join(part.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"])
    score = F.expr(f"cast(a as decimal(20)) * {SCALE} div (cast(l as decimal(20)) + r)")
    lowest = cuts.groupBy("lang", "size", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("c"))
    return lowest.select("lang", "size", "phrase", "a", "c.l", "c.r", "c.score")


def _longest_holder(counts: DataFrame) -> DataFrame:
    """Highest count of a longer phrase that each phrase lies in."""
    parts = F.expr(
        "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), "
        "at -> array_join(slice(split(phrase, ' '), at, n), ' '))))"
    )
    parts = counts.where("size > 2").select("lang", "a", F.explode(parts).alias("phrase"))
    return parts.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def find_phrases(docs: DataFrame, support: int = 30, absorbed_percent: int = 80) -> DataFrame:
    """Phrases of each language with at least ``support`` occurrences, scored by how they stick together.

    ``docs`` needs lang and text; other columns are ignored, null languages are ``und`` and null
    texts are empty. A-Z count as a-z; punctuation and line ends part pieces that no phrase crosses.
    Returns lang, phrase (words joined by a space), its count a, the counts l and r of its two
    parts, the language's number of words n, and score: two million times a / (l + r), rounded
    down, at the cut that gives the lowest (the earliest of equal ones). A phrase gives way to a
    longer one around it that has ``absorbed_percent`` of its occurrences. Repeated rows count
    each time; an empty table has no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = cut_lineage(_mine(texts, (2,), support))
    longer = _mine(texts, tuple(range(3, LONGEST + 1)), support, _frequent_table(pairs))
    counts = cut_lineage(_count(texts, support, _frequent_table(pairs.unionAll(longer))))
    scored = _weakest_cut(counts).join(_longest_holder(counts), ["lang", "phrase"], "left")
    absorbed = F.expr(f"cast(longer as decimal(20)) * 100 >= cast(a as decimal(20)) * {int(absorbed_percent)}")
    words = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    kept = scored.where(~F.coalesce(absorbed, F.lit(False)))
    return kept.join(words, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def rank_phrases(phrases: DataFrame, top: int = 2_000) -> DataFrame:
    """The first ``top`` phrases of each language by score, then count, then spelling."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts, so that no task sorts all phrases of a large language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    parts = phrases.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    )
    best = parts.where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", *[c for c in phrases.columns if c != "lang"])
