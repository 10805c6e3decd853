"""Score whole texts with a word trigram model held as a weighted backoff automaton.

States are the root, every word, and every pair of words that training saw at
least twice. Their arcs are the words seen next in training, weighted with
smoothed log-probabilities. Where a state has no arc for the next word, a
failure arc with a weight of its own leads from the pair to its last word, and
from the word to the root, which reads any word. The state before a token is
the longest run of words before it that is a state, so a text is read from
left to right with the states of all its tokens side by side.

The automaton grows with the corpus, so no task holds all of it. Documents
lie in buckets of bounded size. Each bucket counts the words and pairs in its
own texts, the counts are summed over all buckets, and each bucket gets the
sums of its own keys back. Then the same is done for the triples that start at
a pair that is a state. That gives each bucket the states and arcs that its
texts can reach. Counts travel as packed blocks of one bucket and one range of
hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.jobs.tables import load
from sluice.llm.tables import pick
from sluice.llm.words import joined, slices, word_hashes

BUCKET_BYTES = 8 << 20
#: Weight of the root in every word's state, and of a pair's last word in the pair's state, in words seen.
PRIOR_WORDS = 300.0
PRIOR_PAIRS = 100.0
#: Pairs seen less often are no states: what followed them once says little.
LEAST_PAIRS = 2
#: Bits kept of the hashes of pairs and triples. With 5 million million of them, one in 200 shares its hash.
RUN_BITS = 50
END = np.uint64(2)
START = np.uint64(4)


def held_out(doc_id: Column) -> Column:
    """The documents that training leaves out: a seventh, by a checksum of the id. A null id is trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens with START before each text's, and each text's number of tokens. An end follows its words."""
    words, at = word_hashes(texts)
    return np.insert(np.insert(words, at[1:], END), at[:-1] + np.arange(len(at) - 1), START), np.diff(at) + 1


def _runs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return joined(before, tokens) >> np.uint64(64 - RUN_BITS)


def _distinct(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, how often each was learned, and each row's place among them."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, learned, len(found)).astype(np.int64), at.astype(np.int32)


def packed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed with their first bytes together, then their second bytes, and so on."""
    return zstandard.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


class Bucket:
    """The tokens of one bucket's texts, and the part of the automaton that they can reach.

    Counts are those of the bucket alone until `learn` and `learn_triples`
    replace them by those of the whole corpus.
    """

    def __init__(self, docs: pa.Table):
        trained = ~docs.column("held_out").to_numpy()
        parts = [_tokens(s.column("text")) for chunk in docs.column("text").chunks for s in slices(pa.record_batch([chunk], ["text"]), "text")]
        tokens, self.lengths = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        learned = np.repeat(trained, self.lengths + 1)
        self.words, self.word_counts, word = _distinct(tokens, learned)
        # A token's state is the word before it. START is read by no state.
        read = np.flatnonzero(tokens != START)
        self.learned, self.word, self.state = learned[read], word[read], word[read - 1]
        self.hashes = _runs(tokens[read - 1], tokens[read])
        self.tokens = tokens[read]
        self.pairs, self.pair_counts, self.pair = _distinct(self.hashes, self.learned)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def learn(self, word_counts: np.ndarray, pair_counts: np.ndarray) -> None:
        """Take the corpus's counts of words and pairs, and find the tokens that are read from the state of a pair."""
        self.word_counts, self.pair_counts = word_counts, pair_counts
        seen = pair_counts[self.pair]
        after_pair = np.concatenate([[False], seen[:-1] >= LEAST_PAIRS])
        after_pair[self.starts] = False
        # A triple was seen only if its last two words were.
        self.long = np.flatnonzero(after_pair & (seen > 0))
        self.after_pair = after_pair
        self.triples, self.triple_counts, self.triple = _distinct(_runs(self.hashes[self.long - 1], self.tokens[self.long]), self.learned[self.long])

    def learn_triples(self, counts: np.ndarray) -> None:
        self.triple_counts = counts

    def read(self, total: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of every token: from the root, and from the state that the words before it lead to."""
        root = np.log10((self.word_counts + 1) / (total + distinct + 1))[self.word]
        words = self.word_counts[self.state]
        from_word = _follow(self.pair_counts[self.pair], words, PRIOR_WORDS, root)
        arcs = np.zeros(len(root), np.int64)
        arcs[self.long] = self.triple_counts[self.triple]
        at = np.flatnonzero(self.after_pair)
        walked = from_word.copy()
        walked[at] = _follow(arcs[at], self.pair_counts[self.pair[at - 1]], PRIOR_PAIRS, from_word[at])
        return root, walked


def _follow(arcs: np.ndarray, seen: np.ndarray, prior: float, below: np.ndarray) -> np.ndarray:
    """Weights of reading tokens from states seen `seen` times: by the arc where there is one, else by failure to the state below."""
    failure = np.log10(prior / (seen + prior))
    return np.where(arcs > 0, np.log10((arcs + prior * 10**below) / (seen + prior)), failure + below)


def _blocks(bucket: int, ranges: int, **counted: tuple[np.ndarray, np.ndarray, int]) -> pa.Table:
    """Sorted keys of so many bits and their counts, one row for each range of hashes."""
    columns = {"range": pa.array(range(ranges), pa.int32()), "bucket": pa.array([bucket] * ranges, pa.int32())}
    for name, (keys, counts, bits) in counted.items():
        edges = np.array([(r << bits) // ranges for r in range(1, ranges)], np.uint64)
        cuts = np.searchsorted(keys, edges)
        columns[name] = pa.array([packed(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys, cuts)], pa.binary())
        columns[f"{name}_counts"] = pa.array([packed(c) for c in np.split(counts, cuts)], pa.binary())
    return pa.table(columns)


def _count(ranges: int):
    """Counts of a bucket's distinct words and pairs."""

    def count(docs: pa.Table) -> pa.Table:
        own = Bucket(docs)
        return _blocks(docs.column("bucket")[0].as_py(), ranges, words=(own.words, own.word_counts, 64), pairs=(own.pairs, own.pair_counts, RUN_BITS))

    return count


def _count_triples(ranges: int):
    """Counts of a bucket's distinct triples that start at the state of a pair."""

    def count(docs: pa.Table, blocks: pa.Table) -> pa.Table:
        own = Bucket(docs)
        own.learn(_told(blocks, "words_counts"), _told(blocks, "pairs_counts"))
        return _blocks(docs.column("bucket")[0].as_py(), ranges, triples=(own.triples, own.triple_counts, RUN_BITS))

    return count


def _told(blocks: pa.Table, column: str) -> np.ndarray:
    """The counts of a bucket's sorted keys, put together from its ranges."""
    held = blocks.select(["range", column]).drop_null().sort_by("range").column(column)
    return np.concatenate([unpacked(b) for b in held.to_pylist()]).astype(np.int64)


def _sum_blocks(*names: str):
    """The blocks of one range with each key's count in the whole corpus."""

    def add(table: pa.Table) -> pa.Table:
        columns = {"range": table.column("range"), "bucket": table.column("bucket")}
        for name in names:
            keys = [np.cumsum(unpacked(b), dtype=np.uint64) for b in table.column(name).to_pylist()]
            counts = np.concatenate([unpacked(b) for b in table.column(f"{name}_counts").to_pylist()])
            distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(at, counts, len(distinct))[at]
            columns[f"{name}_counts"] = pa.array([packed(b) for b in np.split(totals, np.cumsum([len(k) for k in keys])[:-1])], pa.binary())
        return pa.table(columns)

    return add


def _score(total: int, distinct: int):
    def score(docs: pa.Table, blocks: pa.Table) -> pa.Table:
        own = Bucket(docs)
        own.learn(_told(blocks, "words_counts"), _told(blocks, "pairs_counts"))
        own.learn_triples(_told(blocks, "triples_counts"))
        root, walked = own.read(total, distinct)
        known = (own.word_counts[own.word] > 0).astype(np.int64)
        return pa.table(
            {
                "id": docs.column("id"),
                "held_out": docs.column("held_out"),
                "n_tokens": pa.array(own.lengths, pa.int64()),
                "n_known": pa.array(np.add.reduceat(known, own.starts), pa.int64()),
                "train_tokens": pa.array(np.full(len(own.starts), total), pa.int64()),
                "base_score": pa.array(np.add.reduceat(root, own.starts)),
                "score": pa.array(np.add.reduceat(walked, own.starts)),
            }
        )

    return score


def _word_totals(batches):
    """Counts of each slice's distinct tokens, for the size of the vocabulary."""
    for batch in batches:
        for part in slices(batch, "text"):
            tokens = _tokens(part.column("text"))[0]
            words, counts = np.unique(tokens[tokens != START], return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's log10 probability under a model trained on the corpus.

    Returns `<id_col>, held_out, n_tokens, n_known, train_tokens, base_score,
    score`. Tokens are lower-cased words and one end per text, so an empty or
    null text has one token. `base_score` uses single words alone. Held-out
    documents are scored but not learned from. Rows that repeat are counted
    and scored each time.
    """
    rows = pick(docs, id_col, text_col).toDF("id", "text").select("id", F.coalesce("text", F.lit("")).alias("text"), held_out(F.col("id")).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    words = rows.filter("not held_out").select("text").mapInArrow(_word_totals, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    ranges = 1 << math.ceil(math.log2(buckets))
    placed = rows.withColumn("bucket", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(buckets)).cast("int")).repartition(buckets, "bucket")
    by_bucket = placed.groupBy("bucket")

    counted = by_bucket.applyInArrow(_count(ranges), "range int, bucket int, words binary, words_counts binary, pairs binary, pairs_counts binary")
    summed = counted.groupBy("range").applyInArrow(_sum_blocks("words", "pairs"), "range int, bucket int, words_counts binary, pairs_counts binary")

    counted = by_bucket.cogroup(summed.groupBy("bucket")).applyInArrow(_count_triples(ranges), "range int, bucket int, triples binary, triples_counts binary")
    triples = counted.groupBy("range").applyInArrow(_sum_blocks("triples"), "range int, bucket int, triples_counts binary")
    scored = by_bucket.cogroup(summed.unionByName(triples, allowMissingColumns=True).groupBy("bucket")).applyInArrow(
        _score(total, distinct), "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_col)


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a trigram model of all documents but a seventh, which is held out."""
    return score_texts(load(spark, tables_dir, "documents"))
