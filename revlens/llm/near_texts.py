"""Near-duplicate texts: MinHash bands find candidates, sequential tests drop most of them,
full shingle sets settle the rest.

1. Every text becomes a set of word shingles. Texts with equal sets are one class, however
   many copies there are, and only classes go on.
2. Classes whose signatures agree on a whole band are candidates. Chains of candidates form
   families; pairs outside a family are never looked at again.
3. A family is compared in tiles of bounded size. Signatures are compared batch by batch, and
   a pair is dropped once the posterior probability that it is similar enough falls below the
   chosen miss probability. Survivors are compared on their full sets. Classes that are
   already connected need no comparison, so a large group of copies costs few.
4. A family of several tiles first meets its first block, which connects its bulk. The classes
   still outside the bulk are then compared with every block, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import ceil, comb, log, log1p

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.shingles import permutations, shingle_set, signature
from revlens.operators.joins import broadcast_if_small
from revlens.sources.storage import cut_lineage

ROWS = 8  # hashes in a band
UNSEEN = 5e-4  # chance that a pair just similar enough shares no band
BATCH = 32  # hashes compared between two looks at the posterior
MISS = 1e-4  # posterior probability of a similar pair below which it is dropped
BLOCK = 100  # classes of a family on each side of a tile
LISTED_MAX_ROWS = 4_000_000  # documents on a list, up to which it goes to the texts and not the texts to it


def bands_for(percent: int) -> int:
    """Bands of a signature for which pairs of that similarity are missed no more often than ``UNSEEN``."""
    shared = min(max(percent, 50), 99) / 100
    return ceil(log(UNSEEN) / log1p(-(shared**ROWS)))


def fewest_matches(hashes: int, threshold: float, miss: float) -> int:
    """Matches among ``hashes`` from which a pair may still be similar enough.

    With a uniform prior the posterior of the similarity is a Beta distribution, whose tail
    above the threshold equals a binomial sum.
    """
    tail = accumulate(
        comb(hashes + 1, k) * threshold**k * (1 - threshold) ** (hashes + 1 - k) for k in range(hashes + 1)
    )
    return next(matches for matches, p in enumerate(tail) if p >= miss)


def are_similar(first: np.ndarray, second: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union."""
    both = np.intersect1d(first, second, assume_unique=True).size
    return 100 * both >= percent * (first.size + second.size - both)


def link_classes(
    signatures: np.ndarray, sets: list[np.ndarray], component: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Links that connect all similar rows of a tile whose components differ so far."""
    component = component.copy()
    sizes = np.array([s.size for s in sets])
    looks = range(BATCH, signatures.shape[1] + 1, BATCH)
    least = {look: fewest_matches(look, percent / 100, MISS) for look in looks}
    for row in range(1, len(sets)):
        small, large = np.minimum(sizes[:row], sizes[row]), np.maximum(sizes[:row], sizes[row])
        left = np.flatnonzero((component[:row] != component[row]) & (100 * small >= percent * large))
        matches = np.zeros(left.size, int)
        for look in looks:
            part = slice(look - BATCH, look)
            matches += (signatures[left, part] == signatures[row, part]).sum(axis=1)
            left, matches = left[matches >= least[look]], matches[matches >= least[look]]
        for other in left[np.argsort(-matches, kind="stable")]:
            if component[other] != component[row] and are_similar(sets[row], sets[other], percent):
                component[component == component[other]] = component[row]
                yield row, int(other)


def _sketch(docs: DataFrame, bands: int) -> DataFrame:
    """One row per document: its set's size and digest, and the signature of the set."""

    @F.pandas_udf("n_shingles long, class binary, signature binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        functions, rows = permutations(bands * ROWS), []
        for text in texts:
            hashes = shingle_set(text)
            if hashes.size:
                rows.append((hashes.size, xxhash.xxh3_128_digest(hashes), signature(hashes, functions).tobytes()))
            else:
                rows.append((0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "class", "signature"])

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        sketch(F.coalesce("text", F.lit(""))).alias("sketch"),
    ).select("doc_id", "text_key", "sketch.*")


def _families(classes: DataFrame, bands: int) -> DataFrame:
    """Class and family of every class that shares a band with another."""
    width = 4 * ROWS
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda band: F.xxhash64(band, F.substring(F.col("signature"), band * width + 1, F.lit(width))),
    )
    members = classes.select("class", F.explode(keys).alias("band"))
    first = members.groupBy("band").agg(F.min("class").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = members.join(first, "band").select("class", "first")
    return connected_components(links).select(F.col("node").alias("class"), F.col("component").alias("family"))


def _members(docs: DataFrame, sketches: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` (class, doc_id, text_key and more) with each class's signature and full set.

    ``places`` is narrow: unless it is very long, neither texts nor signatures of other documents
    are shuffled.
    """

    @F.pandas_udf("binary")
    def full_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_set(text).tobytes())

    rows = broadcast_if_small(places.select(F.struct("doc_id", "text_key").alias("row"), "class"), LISTED_MAX_ROWS)
    texts = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")).alias("row"), "text")
    signatures = sketches.select(F.struct("doc_id", "text_key").alias("row"), "signature")
    sets = texts.join(rows, "row").select("class", full_set("text").alias("shingles")).dropDuplicates(["class"])
    signed = signatures.join(rows, "row").select("class", "signature").dropDuplicates(["class"])
    return places.drop("doc_id", "text_key").join(signed, "class").join(sets, "class")


def _compare_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    """Links (first, second) found in tiles of class, component, signature and shingles."""

    def links_of(tile: pd.DataFrame) -> pd.DataFrame:
        signatures = np.stack([np.frombuffer(s, "<u4") for s in tile["signature"]])
        sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]]
        names, component = tile["class"].to_numpy(), pd.factorize(tile["component"])[0]
        found = [(names[a], names[b]) for a, b in link_classes(signatures, sets, component, percent)]
        return pd.DataFrame(found, columns=["first", "second"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_tile: list[pd.DataFrame] = []
        for batch in batches:
            for key, rows in batch.groupby("tile", sort=False):
                if open_tile and open_tile[0]["tile"].iloc[0] != key:
                    yield links_of(pd.concat(open_tile))
                    open_tile = []
                open_tile.append(rows)
        if open_tile:
            yield links_of(pd.concat(open_tile))

    # Dealt by range, tiles spread evenly over the tasks whatever their keys.
    dealt = tiles.repartitionByRange(F.col("tile")).sortWithinPartitions("tile", "class")
    return dealt.mapInPandas(compare, "first binary, second binary")


def _spread(key: str, salt: int, parts: Column) -> Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit(salt)), parts)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) that chains of similar texts connect.

    Two texts are linked when their sets of five-word shingles share at least ``percent`` of
    their union. Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id of the group), group (the same for all of a group's rows) and text_key
    (xxhash64 of the text). A text that is null or has no word is linked with nothing and has no
    group; other columns are ignored.
    """
    bands = bands_for(percent)
    sketches = cut_lineage(_sketch(docs, bands))
    classes = sketches.where("class is not null").groupBy("class")
    # All copies of a class have the same signature.
    families = cut_lineage(_families(classes.agg(F.any_value("signature").alias("signature")), bands))
    copies = classes.agg(F.min(F.struct("doc_id", "text_key")).alias("copy")).select("class", "copy.*")
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    places = cut_lineage(copies.join(families, "class").join(sizes, "family"))
    members = cut_lineage(
        _members(docs, sketches, places)
        .withColumn("block", _spread("class", 1, F.col("blocks")))
        .withColumn("component", F.col("class"))
    )
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    own_block = F.array(F.col("block"))
    first = members.withColumn("at", F.explode(F.when(F.col("block") == 0, every_block).otherwise(own_block)))
    links = cut_lineage(_compare_tiles(first.withColumn("tile", F.xxhash64("family", "at")), percent))

    split = members.where("blocks > 1").drop("component")
    if not split.isEmpty():
        found = connected_components(links)
        placed = split.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn(
            "component", F.coalesce("component", "class")
        )
        bulk = (
            placed.groupBy("family", "component")
            .agg(F.count("*").alias("n"))
            .groupBy("family")
            .agg(F.max_by("component", F.struct("n", "component")).alias("bulk"), (F.sum("n") - F.max("n")).alias("outside"))
            .where("outside > 0")
            .withColumn("chunks", F.ceil(F.col("outside") / BLOCK))
        )
        rest = placed.join(bulk, "family")
        every_chunk = F.sequence(F.lit(0), F.col("chunks") - 1)
        blocks = rest.withColumn("at", F.col("block")).withColumn("chunk", F.explode(every_chunk))
        outside = (
            rest.where("component != bulk")
            .withColumn("at", F.explode(every_block))
            .withColumn("chunk", _spread("class", 2, F.col("chunks")))
            .where("at != block")
        )
        tiles = blocks.unionByName(outside).withColumn("tile", F.xxhash64("family", "at", "chunk"))
        links = cut_lineage(links.unionByName(_compare_tiles(tiles, percent)))

    groups = connected_components(links).withColumnRenamed("node", "class")
    named = sketches.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = named.where("class is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.col("component").alias("group"),
        "text_key",
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each group of near duplicates.

    The row with the smallest doc_id stays; an id and text that repeat are one document.
    """
    row = F.struct("doc_id", "text_key").alias("_row")
    groups = cut_lineage(
        near_duplicates(docs, percent).groupBy("group", row).agg(F.count("*").alias("copies"))
    )
    order = F.struct(F.col("_row.doc_id").isNull(), "_row")
    first = groups.where("group is not null").groupBy("group").agg(F.min_by("_row", order).alias("first"))
    kept = F.col("group").isNull() | F.col("_row").eqNullSafe(F.col("first"))
    # Most documents stay as they are, so the list of the others is the short one.
    others = cut_lineage(
        groups.join(first, "group", "left").select("_row", "copies", kept.alias("kept")).where("copies > 1 or not kept")
    )
    keyed = docs.withColumn(
        "_row", F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    )
    left = keyed.join(broadcast_if_small(others.select("_row"), LISTED_MAX_ROWS), "_row", "left_anti")
    repeated = others.where("kept")
    if not repeated.isEmpty():
        left = left.unionAll(
            keyed.join(broadcast_if_small(repeated.select("_row"), LISTED_MAX_ROWS), "_row", "left_semi").dropDuplicates(["_row"])
        )
    return left.drop("_row")
