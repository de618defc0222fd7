"""Exact BM25 top-k search with block-max pruning, shard by shard."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import give_back_memory, stored

K1, B = 1.2, 0.75
#: Terms of rows, each counted once a row, in one shard's index.
SHARD_POSTINGS = 3 << 19
#: Queries are broadcast in blocks of about so many terms and queries.
QUERY_TERMS, QUERY_ROWS = 4 << 20, 1 << 16
BLOCK_ROWS = 128
#: Terms in more than this share of a shard's rows have a score for every row, if so many scores hold them.
COMMON, DENSE_SCORES = 0.03, 1 << 23
#: Rows are ordered by how they use the most frequent terms: so many terms, in so many directions.
ORDERING_TERMS, DIRECTIONS = 64, 4
#: So many queries are answered at once, or fewer if they have more postings of rare terms, or more scores, than this.
QUERIES_AT_ONCE, POSTINGS_AT_ONCE = 128, 1 << 20
#: One row in so many is searched first, for a score that a query's best rows reach at least.
SAMPLED = 16
#: Bounds are added up in 32 bits, and off by less than this share.
ROUNDING = 1e-4
ROWS_AT_ONCE = 1000
BETWEEN_TERMS = r"[^\p{L}\p{N}_]+"
ANSWERS = "query_id bigint, best array<struct<loss: double, id: bigint>>"


def term_vectors(rows: DataFrame) -> DataFrame:
    """``(id, terms, counts, n_terms)`` for every row of ``rows (id, text)``.

    Terms are runs of letters, digits and underscores, lower-cased, as 64-bit hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, len(b), ROWS_AT_ONCE)):
            words = pc.split_pattern_regex(pc.utf8_lower(batch["text"].fill_null("")), BETWEEN_TERMS)
            row = pc.list_parent_indices(words).to_numpy().astype(np.int64)
            found = words.flatten().dictionary_encode()
            names = found.dictionary.cast(pa.binary()).to_pylist()
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names)).view(np.int64)
            kept = np.array([name != b"" for name in names], bool)[found.indices.to_numpy()]
            pairs, counts = np.unique((row * len(names) + found.indices.to_numpy())[kept], return_counts=True)
            row, term = np.divmod(pairs, max(1, len(names)))
            starts = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)), pa.int32())
            lengths = np.bincount(row, counts, len(batch)).astype(np.int64)
            columns = [
                batch["id"],
                pa.ListArray.from_arrays(starts, pa.array(hashes[term])),
                pa.ListArray.from_arrays(starts, pa.array(counts, pa.int32())),
                pa.array(lengths),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "terms", "counts", "n_terms"])
        give_back_memory()

    return rows.mapInArrow(run, "id bigint, terms array<bigint>, counts array<int>, n_terms bigint")


class Queries(NamedTuple):
    """A block of queries; their terms are places in ``vocabulary``, which is sorted."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray


class ShardIndex:
    """An inverted index of some rows, with the common terms' greatest score in every block of rows.

    It holds the terms of ``queries``. Their weights come from all rows of the
    table, so results of several shards compare. Rare terms have lists of postings;
    common ones have a count and a score for every row. Rows that use the same
    frequent terms, such as those in one language, lie together, so that many blocks
    can do little for a query.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, queries: Queries, mean_length: float):
        place = pc.index_in(pa.array(terms), pa.array(queries.vocabulary)).fill_null(-1).to_numpy()
        asked = np.flatnonzero(place >= 0)
        asked = asked[np.argsort(place[asked], kind="stable")]
        place, counts, row = place[asked], counts[asked], np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[asked]
        self.held = np.bincount(place, minlength=len(queries.vocabulary))
        self.starts = np.cumsum(self.held) - self.held
        self.width = -(-len(ids) // BLOCK_ROWS) * BLOCK_ROWS
        often = np.flatnonzero(self.held > COMMON * len(ids))
        often = often[np.argsort(-self.held[often], kind="stable")][: DENSE_SCORES // self.width]
        parts = [slice(self.starts[term], self.starts[term] + self.held[term]) for term in often]
        order = _alike(len(ids), [row[part] for part in parts[:ORDERING_TERMS]])
        row = np.argsort(order).astype(np.int32)[row]
        self.ids, self.norm = ids[order], K1 * (1 - B + B * lengths[order] / mean_length)
        scores = _scores(queries.weights[place], counts, self.norm[row])
        self.dense_of = np.full(len(self.held), -1, np.int32)
        self.dense_of[often] = np.arange(len(often))
        self.weights = queries.weights[often]
        self.counts = np.zeros((self.width, len(often)), np.min_scalar_type(int(counts.max(initial=0))))
        self.scores = np.zeros((self.width, len(often)), np.float32)
        for k, part in enumerate(parts):
            self.counts[row[part], k], self.scores[row[part], k] = counts[part], scores[part]
        self.block_max = self.scores.reshape(-1, BLOCK_ROWS, len(often)).max(axis=1)
        self.posting_rows, self.posting_scores = row, scores

    def answers(self, queries: Queries, floors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """:meth:`top` for all queries, a bounded number at a time."""
        work = np.cumsum(np.concatenate([[0], np.where(self.dense_of < 0, self.held, 0)[queries.terms]]))[queries.starts]
        start, most = 0, max(1, min(QUERIES_AT_ONCE, POSTINGS_AT_ONCE // self.width))
        while start < len(queries.ids):
            stop = int(np.searchsorted(work, work[start] + POSTINGS_AT_ONCE, "right")) - 1
            stop = min(max(stop, start + 1), start + most, len(queries.ids))
            terms = [queries.terms[a:b] for a, b in zip(queries.starts[start:stop], queries.starts[start + 1 : stop + 1], strict=True)]
            yield from self.top(terms, floors[start:stop], k)
            start = stop

    def top(self, queries: list[np.ndarray], floors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query's distinct terms the ``k`` best rows that reach its floor, and their scores.

        Rare terms are scored first. What the common ones can add at most is known for
        every block of rows; a block is scored further only for the queries whose floor
        some row of it can still reach.
        """
        number, terms = np.repeat(np.arange(len(queries)), [len(x) for x in queries]), np.concatenate(queries)
        dense = self.dense_of[terms]
        asked = np.zeros((len(queries), len(self.weights)), np.float32)
        asked[number[dense >= 0], dense[dense >= 0]] = 1
        rare = self._rare(number[dense < 0], terms[dense < 0], len(queries))
        bounds = rare.reshape(len(queries), -1, BLOCK_ROWS).max(axis=2) + asked @ self.block_max.T
        floors = floors - ROUNDING * (1 + floors)
        known = np.zeros(rare.shape)
        for block, bound in enumerate(bounds.T):
            able, rows = np.flatnonzero((bound >= floors) & (bound > 0)), slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
            known[able, rows] = rare[able, rows] + asked[able] @ self.scores[rows].T
        for query, floor in enumerate(floors):
            yield self._best(rare[query], known[query], np.flatnonzero(asked[query]), floor, k)

    def _rare(self, number: np.ndarray, terms: np.ndarray, n_queries: int) -> np.ndarray:
        """What rare terms add to every row's score for each query; ``number`` is the query that a term belongs to."""
        sizes = self.held[terms]
        ends = np.cumsum(sizes)
        postings = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - ends + sizes, sizes)
        cells = np.repeat(number * self.width, sizes)
        cells += self.posting_rows[postings]
        return np.bincount(cells, self.posting_scores[postings], n_queries * self.width).reshape(n_queries, -1)

    def _best(self, rare: np.ndarray, known: np.ndarray, dense: np.ndarray, floor: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best rows of one query by their scores in 64 bits; ``known`` has them in 32, or zero for rows left out."""
        rows = np.flatnonzero(known >= max(floor, 1e-30))
        if len(rows) > k:
            least = np.partition(known[rows], -k)[-k]
            rows = rows[known[rows] >= least - ROUNDING * (1 + least)]
        if not len(rows):
            return self.ids[:0], self.norm[:0]
        exact = _scores(self.weights[dense], self.counts[rows[:, None], dense], self.norm[rows, None])
        scores = np.round(rare[rows] + exact.sum(axis=1), 9)
        rows, scores = rows[scores > 0], scores[scores > 0]
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def _alike(n_rows: int, holders: list[np.ndarray]) -> np.ndarray:
    """An order of rows in which those that hold the same terms lie together; ``holders`` has each term's rows.

    Rows are grouped by the signs of their places along the main directions in which they differ.
    """
    if not holders:
        return np.arange(n_rows)
    held = np.zeros((n_rows, len(holders)), np.float32)
    for k, rows in enumerate(holders):
        held[rows, k] = 1
    held -= held.mean(axis=0)
    main = np.linalg.eigh(held.T @ held)[1][:, ::-1][:, :DIRECTIONS]
    return np.lexsort((held @ main > 0).T[::-1])


def _scores(weights: np.ndarray, counts: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return weights * counts * (K1 + 1) / (counts + norm)


def search(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, id, score, rank)``: the ``k`` rows with the best BM25 scores for each query.

    ``rows`` and ``queries`` have id and text. Every distinct term of a query's
    whole text counts once. Ties rank by id; rows that share no term with a query
    aren't results. Null and blank texts match nothing; a null id comes back as -1;
    a repeated query is answered once, and queries that share an id but not their
    text share one list of results; other columns are ignored.

    Term statistics are counted over all rows. The queries are broadcast in blocks
    of bounded size. For each block every task indexes its share of the rows and
    answers the block from it, so neither rows nor queries are shuffled; the
    shards' best rows are merged in two steps. A sample of the rows is searched
    first: the score of a query's ``k``-th row there is a floor that every shard can
    prune by, since the best ``k`` of all rows can't score less.
    """
    vectors = stored(term_vectors(rows.select(F.col("id").cast("bigint"), "text")), "term-vectors")
    distinct = queries.select(F.col("id").cast("bigint"), "text").distinct()
    asked = stored(term_vectors(distinct).select("id", "terms"), "query-vectors")
    holders = stored(vectors.select(F.explode("terms").alias("term")).groupBy("term").count(), "term-rows")
    total, mean_length, postings = vectors.agg(F.count("*"), F.avg("n_terms"), F.sum(F.size("terms"))).first()
    n_queries, n_terms = asked.agg(F.count("*"), F.sum(F.size("terms"))).first()
    shards = math.ceil((postings or 1) / SHARD_POSTINGS)
    blocks = max(1, math.ceil((n_terms or 0) / QUERY_TERMS), math.ceil(n_queries / QUERY_ROWS))
    sampled = stored(vectors.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0), "sampled-vectors") if shards > 1 else None
    best = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id", "terms"), F.lit(blocks)) == block)
        asked_now = _queries(part, holders, total)
        sent = rows.sparkSession.sparkContext.broadcast(asked_now)
        floors = np.zeros(len(asked_now.ids))
        if sampled:
            first = sampled.coalesce(math.ceil(shards / SAMPLED)).mapInArrow(_answering(sent, floors, k, mean_length or 1.0), ANSWERS)
            floors = _floors(first.groupBy("query_id").agg(best), asked_now.ids, k)
        answers = stored(vectors.coalesce(shards).mapInArrow(_answering(sent, floors, k, mean_length or 1.0), ANSWERS), "shard-results")
        sent.destroy()
        found = found.union(answers) if found else answers
    some = F.pmod(F.xxhash64("best"), F.lit(math.isqrt(shards))).alias("some")
    merged = found.groupBy("query_id", some).agg(best).groupBy("query_id").agg(best)
    ranked = merged.select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query_id", "hit.id", (-F.col("hit.loss")).alias("score"), (F.col("rank") + 1).alias("rank"))


def _queries(asked: DataFrame, holders: DataFrame, total: int) -> Queries:
    """One block of queries with the weights of their terms; terms that no row holds are left out."""
    wanted = asked.select(F.explode("terms").alias("term")).distinct()
    known = holders.join(wanted, "term", "left_semi").toArrow().sort_by("term")
    vocabulary, n = known["term"].to_numpy(), known["count"].to_numpy()
    table = asked.toArrow().combine_chunks()
    terms = pc.list_flatten(table["terms"]).to_numpy()
    query = pc.list_parent_indices(table["terms"]).to_numpy()
    held = np.isin(terms, vocabulary)
    places = np.searchsorted(vocabulary, terms[held]).astype(np.int32)
    starts = np.searchsorted(query[held], np.arange(len(table) + 1))
    weights = np.log(1 + (total - n + 0.5) / (n + 0.5))
    return Queries(table["id"].fill_null(-1).to_numpy(), starts, places, vocabulary, weights)


def _floors(best: DataFrame, ids: np.ndarray, k: int) -> np.ndarray:
    """For each query of a block the score of its ``k``-th row in ``best``, or zero where there are fewer."""
    full = best.where(F.size("best") == k).select("query_id", (-F.col("best")[k - 1]["loss"]).alias("floor")).toArrow().sort_by("query_id")
    known, floors = full["query_id"].to_numpy(), full["floor"].to_numpy()
    return np.where(np.isin(ids, known), np.append(floors, 0)[np.searchsorted(known, ids)], 0.0)


def _answering(sent: Broadcast, floors: np.ndarray, k: int, mean_length: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that answers a block of queries from the rows of its task."""

    def answers(held: list[pa.RecordBatch], queries: Queries) -> pa.RecordBatch:
        terms, counts = (np.concatenate([b[name].flatten().to_numpy() for b in held]) for name in ("terms", "counts"))
        sizes = np.concatenate([pc.list_value_length(b["terms"]).to_numpy() for b in held])
        ids, lengths = (np.concatenate([b[name].fill_null(-1).to_numpy() for b in held]) for name in ("id", "n_terms"))
        held.clear()
        index = ShardIndex(ids, lengths, sizes, terms, counts, queries, mean_length)
        del terms, counts
        give_back_memory()
        found = list(index.answers(queries, floors, k))
        starts = np.concatenate([[0], np.cumsum([len(rows) for rows, _ in found])])
        rows, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        hits = pa.StructArray.from_arrays([pa.array(-scores, pa.float64()), pa.array(rows, pa.int64())], names=["loss", "id"])
        best = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), hits)
        return pa.RecordBatch.from_arrays([pa.array(queries.ids), best], ["query_id", "best"]).filter(pa.array(np.diff(starts) > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        queries, held, size = sent.value, [], 0
        if not len(queries.ids) or not len(queries.vocabulary):
            return
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, len(b), ROWS_AT_ONCE)):
            held.append(batch)
            size += len(batch["terms"].flatten())
            if size > 1.5 * SHARD_POSTINGS:
                yield answers(held, queries)
                give_back_memory()
                size = 0
        if size:
            yield answers(held, queries)
        give_back_memory()

    return run
