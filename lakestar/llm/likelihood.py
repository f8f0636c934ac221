"""Language-model scores from a subword lattice.

Every word is a lattice of segmentations into pieces of an existing subword
vocabulary, and the forward recursion in log space sums over all of them.  Words
seen in the training documents are one more arc from start to end of their lattice.
Counts are kept by group (language), and a text's probability sums over the groups:

    P(text) = sum_g P(g) * prod_w [ (1 - new_g) * count_g(w) / N_g + new_g * P_pieces(w) ]

``new_g`` is the group's share of words seen once.  The counts cover all training
documents.  Frequent words are looked up in a table of bounded size inside the tasks;
all others are joined with the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.llm.blocks import PrefixHashes, arrow_type, blocks, lower_table, saved, spark_schema, utf8, words
from lakestar.llm.bpe import HashTable, compiled

#: Words in the table that tasks look up; it takes about 50 bytes a word.
TABLE_WORDS = 400_000

#: Words whose lattices are summed at once.
CHUNK_WORDS = 16_384

#: Groups with counts of their own; smaller ones share the last.
GROUPS = 6

#: The token that ends each text; no word contains a space.
END = b" end"

_LOWER = lower_table()
_WORD = np.ones(256, bool)
_WORD[[32, 9, 10, 11, 12, 13]] = False


def _cut(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    flat, offsets = utf8(batch.column(batch.schema.get_field_index("text")))
    flat = _LOWER[flat]
    starts, ends, row = words(flat, offsets, _WORD)
    return flat, starts, ends, row, PrefixHashes(flat).hashes(starts, ends)


def count_words(docs: DataFrame) -> DataFrame:
    """word (binary), group_no and n over all words and text ends of documents (group_no, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int, bytes], int] = {}
        for batch in blocks(batches, "text"):
            flat, starts, ends, row, own = _cut(batch)
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            of = groups[row].astype(np.uint64)
            _, first, n = np.unique(own * np.uint64(16) + of if len(own) else own, return_index=True, return_counts=True)
            data = flat.tobytes()
            for g, s, e, k in zip(of[first].tolist(), starts[first].tolist(), ends[first].tolist(), n.tolist(), strict=True):
                key = (g, data[s:e])
                counts[key] = counts.get(key, 0) + k
            for g, k in zip(*np.unique(groups, return_counts=True), strict=True):
                counts[int(g), END] = counts.get((int(g), END), 0) + int(k)
            if len(counts) > 500_000:
                yield from _counted(counts)
                counts = {}
        yield from _counted(counts)

    return docs.mapInArrow(run, "word binary, group_no int, n long").groupBy("word", "group_no").agg(F.sum("n").alias("n"))


def _counted(counts: dict[tuple[int, bytes], int]) -> Iterator[pa.RecordBatch]:
    keys, values = list(counts), list(counts.values())
    for k in range(0, len(keys), 20_000):
        part = keys[k : k + 20_000]
        yield pa.record_batch([pa.array([w for _, w in part], pa.binary()), pa.array([g for g, _ in part], pa.int32()), pa.array(values[k : k + 20_000], pa.int64())], ["word", "group_no", "n"])


def count_pieces(found: DataFrame, tokenizer: str) -> dict[int, int]:
    """How often the tokenizer uses each piece in the words of ``found``, every row once."""
    spec = found.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(spec.value)
        counts = np.zeros(len(automaton.bytes), np.int64)
        for batch in batches:
            used = b"".join(automaton.encode([b" " + w for w in batch.column(0).to_pylist()]))
            counts += np.bincount(np.frombuffer(used, "<u4"), minlength=len(counts))
        pieces = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(pieces, pa.int32()), pa.array(counts[pieces], pa.int64())], ["piece", "n"])

    used = found.select("word").mapInArrow(run, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return {r.piece: r.n for r in used.collect()}


class Pieces:
    """Log probabilities of the vocabulary's pieces, and of words as the sum over all their segmentations."""

    def __init__(self, tokenizer: str, used: dict[int, int], types: int):
        """Piece scores from how often the tokenizer uses each piece in ``types`` distinct words."""
        automaton = compiled(tokenizer)
        counts = np.full(len(automaton.bytes), 0.01)
        counts[list(used)] += list(used.values())
        kept = [i for i, piece in enumerate(automaton.bytes) if piece and i not in automaton.special.values()]
        stop = (types + 1) / (counts.sum() + types + 2)
        self.score = np.log(counts[kept] / counts[kept].sum() * (1 - stop))
        self.stop = np.log(stop)
        lengths = [len(automaton.bytes[i]) for i in kept]
        self.sizes, ends = np.unique(lengths), np.cumsum(lengths)
        prefix = PrefixHashes(np.frombuffer(b"".join(automaton.bytes[i] for i in kept), np.uint8))
        self.arcs = HashTable(prefix.hashes(np.concatenate([[0], ends[:-1]]), ends), np.arange(len(kept), dtype=np.int32))

    def log_probability(self, found: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability."""
        return np.concatenate([np.zeros(0), *(self._forward(found[i : i + CHUNK_WORDS]) for i in range(0, len(found), CHUNK_WORDS))])

    def _forward(self, found: list[bytes]) -> np.ndarray:
        """Forward recursion, all words one byte further at each step."""
        lengths = np.array([len(w) + 1 for w in found])
        flat = np.frombuffer(b" " + b" ".join(found), np.uint8)
        first = np.cumsum(lengths) - lengths
        prefix, longest = PrefixHashes(flat), int(self.sizes[-1])
        out, alive = np.zeros(len(found)), np.argsort(-lengths, kind="stable")
        forward = np.zeros((len(found), 1))  # of the last positions, the nearest first
        for n in range(1, int(lengths.max()) + 1):
            count = int(np.searchsorted(-lengths[alive], -n, "right"))
            alive, forward = alive[:count], forward[:count]
            sizes = self.sizes[: np.searchsorted(self.sizes, n, "right")]
            stop = (first[alive] + n)[:, None]
            arc = self.arcs.get(prefix.hashes(stop - sizes, np.broadcast_to(stop, (count, len(sizes)))).ravel()).reshape(count, len(sizes))
            paths = np.where(arc >= 0, self.score[arc] + forward[:, sizes - 1], -np.inf)
            top = paths.max(1)
            here = top + np.log(np.exp(paths - top[:, None]).sum(1))
            done = lengths[alive] == n
            out[alive[done]] = here[done] + self.stop
            forward = np.column_stack([here, forward[:, : longest - 1]])
        return out


@dataclass
class LanguageModel:
    """Counts of all training words by group, totals, and the table of frequent words."""

    counts: DataFrame
    groups: list[str]
    tokens: np.ndarray
    types: int
    new: np.ndarray
    documents: np.ndarray
    pieces: Pieces
    keys: np.ndarray
    table: np.ndarray
    pieces_of_table: np.ndarray


def _grouped(docs: DataFrame, group: str | None, groups: list[str]) -> Column:
    """Number of a row's group; the last is for all others."""
    chosen = F.lit(len(groups))
    for i, name in enumerate(groups):
        chosen = F.when(F.col(group) == name, i).otherwise(chosen)
    return chosen.cast("int")


def fit_language_model(training: DataFrame, tokenizer: str, *, text: str = "text", group: str | None = "lang") -> LanguageModel:
    """Counts over all training documents; the piece scores come from all their distinct words.

    Null texts count as empty ones, which are an end and nothing else; a null group
    is in the last one.  ``group=None`` keeps one group.
    """
    names = [r[0] for r in training.where(F.col(group).isNotNull()).groupBy(group).count().orderBy(F.desc("count"), group).limit(GROUPS - 1).collect()] if group else []
    k = len(names) + 1
    words_by_group = count_words(training.select(_grouped(training, group, names).alias("group_no"), F.col(text).alias("text")))
    columns = [F.sum(F.when(F.col("group_no") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(k)]
    counts = saved(words_by_group.groupBy("word").agg(F.sum("n").alias("n"), *columns))
    is_end = F.col("word") == F.lit(END)
    totals = counts.agg(
        F.count("*"),
        *(F.sum(f"n{i}") for i in range(k)),
        *(F.sum((F.col(f"n{i}") == 1).cast("long")) for i in range(k)),
        *(F.sum(F.when(is_end, F.col(f"n{i}")).otherwise(0)) for i in range(k)),
    ).first()
    values = np.array([v or 0 for v in totals[1:]], float).reshape(3, k)
    least, so_far = 1, 0
    for n, found in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        so_far += found
        if so_far > TABLE_WORDS:
            least = n + 1
            break
    frequent = counts.where(F.col("n") >= least).toArrow()
    found = frequent.column("word").to_pylist()
    pieces = Pieces(tokenizer, count_pieces(counts.where(~is_end), tokenizer), int(totals[0]) - int(values[2].sum() > 0))
    ends = np.cumsum([len(w) for w in found]) if found else np.zeros(0, np.int64)
    keys = PrefixHashes(np.frombuffer(b"".join(found), np.uint8)).hashes(np.concatenate([[0], ends[:-1]]).astype(np.int64), ends) if found else np.zeros(0, np.uint64)
    table = np.column_stack([frequent.column(f"n{i}").to_numpy() for i in range(k)]).astype(np.float64)
    new = np.clip((values[1] + 1) / (values[0] + 2), 1e-6, 0.5)
    return LanguageModel(counts, names, values[0], int(totals[0]), new, values[2], pieces, keys, table, pieces.log_probability(found))


def score_texts(docs: DataFrame, model: LanguageModel, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words and one end; ``base_score`` is the log10 probability
    under the words' smoothed counts, ``score`` the model's log10 probability of the
    text.  Repeated rows are scored each; a null text is empty.
    """
    k, total = len(model.tokens), float(model.tokens.sum())
    divisor = total + 0.5 * (model.types + 1)
    scale, new = (1 - model.new) / np.maximum(model.tokens, 1), np.log(model.new)
    shared = docs.sparkSession.sparkContext.broadcast((model.keys, model.table, model.pieces_of_table, model.pieces))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = own.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = pa.schema([("doc_id", arrow_type(own, "doc_id")), ("text_hash", pa.int64()), ("word", pa.binary()), ("times", pa.int32()), ("pieces", pa.float32()), ("sums", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, table, table_pieces, pieces = shared.value
        known = HashTable(keys, np.arange(len(keys), dtype=np.int32))
        n = table.sum(1)
        by_group = np.logaddexp(np.log(np.maximum(table * scale, 1e-300)), new + table_pieces[:, None])
        values = np.column_stack([np.ones(len(n)), n > 0, np.log10((n + 0.5) / divisor), by_group / np.log(10)])
        for batch in blocks(batches, "text"):
            flat, starts, ends, row, own_hashes = _cut(batch)
            at = known.get(own_hashes)
            sums = np.zeros((batch.num_rows, k + 3))
            here = at >= 0
            for i in range(k + 3):
                sums[:, i] = np.bincount(row[here], values[at[here], i], batch.num_rows)
            rest = np.flatnonzero(~here)
            _, first, times = np.unique(own_hashes[rest] ^ (row[rest].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_counts=True)
            chosen, data = rest[first], flat.tobytes()
            found = [data[s:e] for s, e in zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)]
            spelled = dict.fromkeys(found)
            spelled = dict(zip(spelled, pieces.log_probability(list(spelled)).tolist(), strict=True))
            place = np.concatenate([np.arange(batch.num_rows), row[chosen]])
            hashes = batch.column(1).take(pa.array(place))
            ids = batch.column(0).take(pa.array(place))
            # A document's own row gets a key that is no word, so that these rows spread over the join's tasks.
            marks = [b" %d" % h for h in batch.column(1).to_pylist()]
            none, rare = [None] * len(found), [None] * batch.num_rows
            columns = [ids, hashes, pa.array(marks + found, pa.binary()), pa.array([1] * batch.num_rows + times.tolist(), pa.int32()), pa.array(rare + [spelled[w] for w in found], pa.float32()), pa.array(sums.tolist() + none, pa.list_(pa.float64()))]
            for i in range(0, len(place), 20_000):
                yield pa.record_batch([c.slice(i, 20_000) for c in columns], schema=schema)

    parts = own.mapInArrow(run, spark_schema(schema)).join(model.counts, "word", "left")
    count, times = F.coalesce("n", F.lit(0)), F.col("times")

    def part(i: int, value: Column) -> Column:
        return F.sum(F.when(F.col("sums").isNotNull(), F.col("sums")[i]).otherwise(times * value)).alias(f"s{i}")

    def in_group(i: int) -> Column:
        seen = F.coalesce(F.col(f"n{i}"), F.lit(0)) * float(scale[i])
        spelled = F.col("pieces") + float(new[i])
        return F.when(seen > 0, F.log10(seen + F.exp(spelled))).otherwise(spelled / float(np.log(10)))

    found = parts.groupBy("doc_id", "text_hash").agg(
        F.count("sums").alias("copies"),
        part(0, F.lit(1.0)),
        part(1, (count > 0).cast("double")),
        part(2, F.log10((count + 0.5) / divisor)),
        *(part(3 + i, in_group(i)) for i in range(k)),
    )
    ends = model.documents
    each = {i: F.col(f"s{i}") / F.col("copies") for i in range(k + 3)}
    weights = np.log10((ends + 1) / (ends.sum() + k)) + np.log10(np.maximum(ends, 0.5) / np.maximum(model.tokens, 1))
    groups = F.array(*(each[3 + i] + float(weights[i]) for i in range(k)))
    scores = found.withColumn("_groups", groups).withColumn("_top", F.array_max("_groups"))
    score = F.col("_top") + F.log10(F.aggregate(F.transform("_groups", lambda x: F.pow(F.lit(10.0), x - F.col("_top"))), F.lit(0.0), lambda a, x: a + x))
    return scores.select(
        "doc_id",
        (F.round(each[0]).cast("long") + 1).alias("n_tokens"),
        (F.round(each[1]).cast("long") + int(ends.sum() > 0)).alias("n_known"),
        F.lit(int(total)).alias("train_tokens"),
        (each[2] + float(np.log10((ends.sum() + 0.5) / divisor))).alias("base_score"),
        score.alias("score"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")
