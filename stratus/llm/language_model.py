"""Scoring texts with a context-mixing language model and a plain word model.

A byte is predicted bit by bit. For several numbers of preceding bytes, a hashed
table holds how often a bit was 0 and 1 in that context. The predictions are
mixed in the logistic domain by weights that a gate selects, learned online, and
the result is refined by what followed such predictions before.

What a byte costs depends on it and the few bytes before it alone. So the corpus
is gathered as counts of distinct byte runs, and each task predicts a run once and
then looks it up. Only tables of fixed size reach the driver; word counts for the
plain model stay in Spark but for the most frequent, which the scoring pass looks up.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import read_corpus_table, written
from stratus.llm.languages import in_fold

CONTEXTS = (2, 3, 4, 5)  # numbers of preceding bytes that predict the next
ORDERS = len(CONTEXTS)
RUN = 6  # bytes of a run: the longest context and the byte it predicts
SLOT_BITS = 23
SLOTS = 1 << SLOT_BITS
REGION_BITS = 6  # parts of the table; the two bytes before the predicted one choose the part
CACHE_BITS = 22
FREQUENT_WORDS = 1 << 16
BLOCK = 1 << 18  # bytes predicted at a time
KEPT = 400_000  # distinct words that a task remembers
GATHERED = 1 << 21  # byte runs that a task holds before it merges equal ones
END = b" end"  # no word has a space
RATE = 0.05
ADDED = np.float32(0.02)  # to both counts of a slot before their ratio is taken
STEPS = 33  # cells of the refinement between certain 0 and certain 1


def _runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, run) for every byte of the texts and a zero byte after each; a run is the byte and the 5 before it."""
    parts, numbers, size = [], [], 0
    for number, text in enumerate(texts):
        data = bytes(RUN - 1) + text + b"\0"
        for start in range(0, len(data) - RUN + 1, BLOCK):
            part = data[start : start + BLOCK + RUN - 1]
            parts.append(part)
            numbers.append(number)
            size += len(part)
            if size >= BLOCK:
                yield _joined(parts, numbers)
                parts, numbers, size = [], [], 0
    if parts:
        yield _joined(parts, numbers)


def _joined(parts: list[bytes], numbers: list[int]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
    lengths = np.array([len(p) for p in parts])
    runs = data.copy()
    for back in range(1, RUN):
        runs[back:] |= data[:-back] << np.uint64(8 * back)
    whole = np.ones(len(data), bool)
    whole[((np.cumsum(lengths) - lengths)[:, None] + np.arange(RUN - 1)).ravel()] = False
    return np.repeat(np.array(numbers), lengths - RUN + 1), runs[whole]


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _words(text: bytes) -> list[bytes]:
    """The lower-case words of a text and its end."""
    return [*text.lower().split(), END]


def _hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)


def _summed(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the sum of their counts."""
    all_keys = np.concatenate(keys)
    order = np.argsort(all_keys)
    distinct, first = np.unique(all_keys[order], return_index=True)
    return distinct, np.add.reduceat(np.concatenate(n)[order], first)


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word ("word") and byte run ("run") occurs in the ``text`` column."""

    def words_of(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"kind": "word", "key": _hashes(counts), "n": np.fromiter(counts.values(), np.int64, len(counts))})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, keys, n = Counter(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            data = list(map(_bytes, batch["text"]))
            for text in data:
                words.update(_words(text))
                if len(words) > KEPT:
                    yield words_of(words)
                    words.clear()
            for _, runs in _runs(data):
                for part, values in zip((keys, n), np.unique(runs, return_counts=True), strict=True):
                    part.append(values)
                if sum(map(len, keys)) > GATHERED:
                    merged, sums = _summed(keys, n)
                    if len(merged) > GATHERED // 2:
                        yield pd.DataFrame({"kind": "run", "key": merged.view(np.int64), "n": sums})
                        merged, sums = merged[:0], sums[:0]
                    keys, n = [merged], [sums]
        yield words_of(words)
        if sum(map(len, keys)):
            merged, sums = _summed(keys, n)
            yield pd.DataFrame({"kind": "run", "key": merged.view(np.int64), "n": sums})

    return texts.select("text").mapInPandas(count, "kind string, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _slots(runs: np.ndarray, bit: int) -> Iterator[np.ndarray]:
    """The table slot of each context for one bit of the runs' last byte."""
    known = (np.uint64(1) << np.uint64(bit)) | ((runs & np.uint64(255)) >> np.uint64(8 - bit))
    before = (runs >> np.uint64(8)) & np.uint64(0xFFFF)
    region = (((before * np.uint64(40503)) >> np.uint64(8)) & np.uint64((1 << REGION_BITS) - 1)) << np.uint64(SLOT_BITS - REGION_BITS)
    for order in CONTEXTS:
        context = (runs >> np.uint64(8)) & np.uint64((1 << 8 * order) - 1)
        mixed = ((context << np.uint64(8)) | known) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(order * 0x632BE59BD9B4E019 % 2**64)
        mixed ^= mixed >> np.uint64(29)
        yield (region | (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - SLOT_BITS + REGION_BITS))).view(np.int64)


def _bit(runs: np.ndarray, bit: int) -> np.ndarray:
    return ((runs >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int64)


def _table_counts(runs: DataFrame) -> DataFrame:
    """(slot, zeros, ones) over all runs and contexts: at most ``SLOTS`` rows.

    Runs that share a region of the table go to one task, so that no slot is sent twice.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(2 * SLOTS, np.float32)
        for batch in batches:
            keys, n = batch["key"].to_numpy().view(np.uint64), batch["n"].to_numpy().astype(np.float32)
            for bit in range(8):
                y = _bit(keys, bit)
                for slots in _slots(keys, bit):
                    np.add.at(sums, y * SLOTS + slots, n)
        sums = sums.reshape(2, SLOTS)
        used = np.flatnonzero(sums.any(axis=0))
        for start in range(0, len(used), BLOCK):
            part = used[start : start + BLOCK]
            yield pd.DataFrame({"slot": part.astype(np.int32), "zeros": sums[0, part], "ones": sums[1, part]})

    before = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    return runs.repartition(F.shiftright(before * 40503, 8).bitwiseAND(F.lit((1 << REGION_BITS) - 1))).mapInPandas(count, "slot int, zeros float, ones float")


@dataclass
class ByteModel:
    """``table``: compressed zeros and ones by slot; ``weights``: a row for each gate; ``refined``: log odds by gate and step."""

    table: Broadcast
    weights: np.ndarray
    refined: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.frombuffer(zlib.decompress(self.table.value), np.float32).reshape(2, SLOTS)

    @cached_property
    def odds(self) -> np.ndarray:
        """Log odds of a 1 by slot; exactly 0 only where nothing was counted."""
        zeros, ones = self.counts
        return np.where(zeros + ones > 0, np.log((ones + ADDED) / (zeros + ADDED)) + np.float32(1e-6), np.float32(0))

    def inputs(self, runs: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of a 1 from each context, and the gate: how many contexts were seen."""
        odds = np.stack([self.odds[slots] for slots in _slots(runs, bit)])
        return odds, np.count_nonzero(odds, axis=0)

    def inputs_without(self, runs: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """``inputs`` for runs that are among those counted: each leaves itself out."""
        y = _bit(runs, bit)
        zeros, ones = np.stack([self.counts[:, slots] for slots in _slots(runs, bit)], axis=1)
        zeros, ones = np.maximum(zeros - (y == 0), 0), np.maximum(ones - y, 0)
        return np.log((ones + ADDED) / (zeros + ADDED)), np.count_nonzero(zeros + ones, axis=0)

    def mixed(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(own * weight[gate] for own, weight in zip(odds, self.weights.T, strict=True)), -11.9, 11.9)

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """The cost in bits of the last byte of each run."""
        cost = np.zeros(len(runs))
        for bit in range(8):
            odds, gate = self.inputs(runs, bit)
            x = self.mixed(odds, gate)
            at = (x + 12) * (STEPS - 1) / 24
            low = at.astype(np.int64)
            after = self.refined[gate, low] * (low + 1 - at) + self.refined[gate, low + 1] * (at - low)
            cost += np.logaddexp(0, np.where(_bit(runs, bit) == 1, -1, 1) * (x + after) / 2)
        return cost / np.log(2)


def _learned_mixers(runs: DataFrame, table: Broadcast) -> pd.DataFrame:
    """From each task the mixer weights learned online over its runs, and the bits seen at each refinement step."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = ByteModel(table, np.full((ORDERS + 1, ORDERS), 1.0 / ORDERS), np.zeros((ORDERS + 1, STEPS)))
        events, seen = np.zeros(ORDERS + 1), np.zeros((2, ORDERS + 1, STEPS))
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.iloc[start : start + 2048]
                keys, n = part["key"].to_numpy().view(np.uint64), part["n"].to_numpy().astype(np.float64)
                for bit in range(8):
                    odds, gate = model.inputs_without(keys, bit)
                    x, y = model.mixed(odds, gate), _bit(keys, bit)
                    p = 1 / (1 + np.exp(-x))
                    np.add.at(seen, (y, gate, np.rint((x + 12) * (STEPS - 1) / 24).astype(np.int64)), n)
                    for g in np.unique(gate):
                        own = gate == g
                        slope = (n[own] * (y[own] - p[own])) @ odds[:, own].T
                        bend = (odds[:, own] * (n[own] * p[own] * (1 - p[own]))) @ odds[:, own].T
                        bend += np.eye(ORDERS) * (np.trace(bend) + n[own].sum()) * 0.05
                        model.weights[g] += RATE * np.linalg.solve(bend, slope)
                        events[g] += n[own].sum()
        yield pd.DataFrame({"weights": [(model.weights * events[:, None]).ravel()], "events": [events], "seen": [seen.ravel()]})

    return runs.mapInPandas(learn, "weights array<double>, events array<double>, seen array<double>").toPandas()


def fit_byte_model(runs: DataFrame) -> ByteModel:
    """Learns from (key, n) byte runs; the tasks' mixers are averaged by the bits they saw."""
    rows = _table_counts(runs).toArrow()
    counts = np.zeros((2, SLOTS), np.float32)
    for side, name in enumerate(("zeros", "ones")):
        counts[side, rows["slot"].to_numpy()] = rows[name].to_numpy()
    del rows
    table = runs.sparkSession.sparkContext.broadcast(zlib.compress(counts, 1))
    learned = _learned_mixers(runs, table)
    events = np.sum(list(learned["events"]), axis=0) if len(learned) else np.zeros(ORDERS + 1)
    weights = np.sum(list(learned["weights"]), axis=0).reshape(ORDERS + 1, ORDERS) if len(learned) else np.zeros((ORDERS + 1, ORDERS))
    weights = np.where(events[:, None] > 0, weights / np.maximum(events, 1)[:, None], 1.0 / ORDERS)
    seen = np.sum(list(learned["seen"]), axis=0).reshape(2, ORDERS + 1, STEPS) if len(learned) else np.zeros((2, ORDERS + 1, STEPS))
    steps = np.linspace(-12, 12, STEPS)
    p = 1 / (1 + np.exp(-steps))
    refined = np.log((seen[1] + 20 * p) / (seen[0] + 20 * (1 - p)))
    return ByteModel(table, weights, np.pad(refined, ((0, 0), (0, 1)), mode="edge"))


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_chars, n_bytes, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) for every document.

    ``score`` is the log10 probability that the byte model learned from
    ``training`` gives the text and its end; ``base_score`` that of a word model
    with one added to every count. A null text is an empty one: only its end is
    scored. Without training rows every bit and word is equally likely.
    """
    counts = written(corpus_counts(training), "corpus-counts")
    words = counts.filter("kind = 'word'").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toPandas().sort_values("key")
    spark = documents.sparkSession
    model = fit_byte_model(counts.filter("kind = 'run'").select("key", "n"))
    shared = spark.sparkContext.broadcast((top["key"].to_numpy(), np.log10(top["n"].to_numpy() + 1.0)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, logs = shared.value
        known: dict[bytes, tuple[float, int]] = {}  # log of the count and 0, or 0 and the hash of a word that isn't frequent
        # The runs predicted last and their costs, each at the place its hash gives; run 0 only follows zero bytes.
        cached, costs = np.zeros(1 << CACHE_BITS, np.uint64), np.zeros(1 << CACHE_BITS)
        costs[0] = model.bits(np.zeros(1, np.uint64))[0]

        def bits_of(runs: np.ndarray) -> np.ndarray:
            places = (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CACHE_BITS)
            bits, missing = costs[places], np.flatnonzero(cached[places] != runs)
            fresh, at = np.unique(runs[missing], return_inverse=True)
            found = model.bits(fresh)
            bits[missing] = found[at]
            cached[places[missing]] = runs[missing]
            costs[places[missing]] = bits[missing]
            return bits

        def learn(words_of: list[list[bytes]]) -> None:
            """Looks up the words of some texts that aren't known yet."""
            words = list(set().union(*words_of).difference(known))
            keys = _hashes(words)
            at = np.minimum(np.searchsorted(frequent, keys), max(len(frequent) - 1, 0))
            hit = frequent[at] == keys if len(frequent) else np.zeros(len(keys), bool)
            values = np.where(hit, logs[at], 0.0) if len(frequent) else np.zeros(len(keys))
            known.update(zip(words, zip(values.tolist(), np.where(hit, 0, keys).tolist(), strict=True), strict=True))

        for batch in batches:
            data, rows = [_bytes(t) for t in batch["text"]], []
            bits = np.zeros(len(data))
            for numbers, runs in _runs(data):
                bits += np.bincount(numbers, bits_of(runs), len(data))
            for start in range(0, len(data), 500):
                if len(known) > KEPT:
                    known.clear()
                part = data[start : start + 500]
                spoken = [_words(t) for t in part]
                learn(spoken)
                for text, words in zip(part, spoken, strict=True):
                    found = [known[w] for w in words]
                    others = [key for _, key in found if key]
                    rows.append((len(text), len(found), len(found) - len(others), sum(x for x, _ in found), others))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_tokens", "known", "logs", "others"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy(), bits=bits)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInPandas(score, f"doc_id {id_type}, n_bytes long, n_tokens long, known long, logs double, others array<long>, bits double")
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("others").alias("key")).join(words, "key").groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more_logs"), F.count("*").alias("more"))
    every = float(np.log10(total + distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_bytes", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * every).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"),
        (F.col("bits") / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def language_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents by models learned from six sevenths of them."""
    documents = read_corpus_table(spark, tables, "documents")
    scores = score_documents(documents, documents.filter(~in_fold(F.col("doc_id"), 7)))
    return scores.select("doc_id", in_fold(F.col("doc_id"), 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
