"""Scores of documents under a hierarchical Pitman-Yor language model of words.

Each context is a restaurant in which the words after it are seated at tables; every table sends
one customer to the restaurant that all contexts share, whose own parent is uniform.  Contexts are
the previous words, each with a restaurant of its own.  Gibbs sweeps reseat all customers of a word
at once given everyone else, and the probabilities of several sweeps are averaged.

Documents are read in blocks.  A block sends each distinct pair of context and word once, with its
count, to the part that owns the word, and gets the pair's probability back.  A context's words lie
in many parts, so ranges of contexts have owners of their own, which add up the customers and tables
that all parts have there and tell each of them the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.llm import words
from manchete.llm.groups import by_group, consecutive, releasing
from manchete.llm.storage import prepare, shuffle_partitions, store

BLOCK_TOKENS = 1_000_000
SWEEPS, SAMPLES = 2, 3
#: How readily a context and the shared restaurant open tables, however few words they hold.
STRENGTH = 1.0
#: Log probabilities travel as whole numbers of such units, in 16 bits.
_SCORE_UNITS = 2048
#: One part in so many also adds up contexts, so that the sums don't fall into ever more and smaller messages.
_PARTS_PER_OWNER = 4

#: No word holds a space.
_START, _END = (xxhash.xxh3_64_intdigest(x) for x in (b"  ", b" "))
_BLOCK = pa.schema(
    [("part", pa.int64()), ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
     ("words", pa.binary()), ("pairs", pa.binary()), ("contexts", pa.binary()), ("places", pa.binary()), ("counts", pa.binary())]
)
_BLOCK_SQL = "part long, block long, doc_ids array<long>, held_out array<boolean>, words binary, pairs binary, contexts binary, places binary, counts binary"


def _pack(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """The lowest bytes of all numbers, then the next ones: of small numbers, only the first compress badly."""
    return numbers.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def _unpack(packed: bytes, kind: str = "<u4") -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def _steps(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers that mostly rise, as the steps between them."""
    return _pack(np.diff(numbers, prepend=numbers.dtype.type(0)), kind)


def _from_steps(steps: bytes, kind: str = "<u4") -> np.ndarray:
    return np.cumsum(_unpack(steps, kind), dtype=kind)


def _ranges(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each part's stretch of the sorted hashes starts, and the end of the last."""
    starts = np.searchsorted(hashes, np.array([(i << 64) // parts for i in range(parts)], np.uint64))
    return np.append(starts, len(hashes))


def _pairs(word: np.ndarray, lengths: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct pairs, ordered by word, and the pair of each token; ``known`` stands for a document's start."""
    before = np.append(known, word[:-1])
    before[np.cumsum(lengths)[:-1]] = known
    return np.unique(word * (known + 1) + before, return_inverse=True)


def _summarise(block: int, parts: int, rows: list[tuple]) -> pa.RecordBatch:
    """A block's distinct pairs, dealt to the parts that own their words, and its documents as word numbers."""
    doc_ids, learn, hashes = zip(*rows)
    lengths = np.array([len(x) for x in hashes])
    known, word = np.unique(np.concatenate(hashes), return_inverse=True)
    # The start of a document is numbered after all words.
    contexts = np.append(known, np.uint64(_START))
    pairs, pair = _pairs(word, lengths, len(known))
    counts = np.bincount(pair[np.repeat(np.array(learn, bool), lengths)], minlength=len(pairs))
    per_word = np.bincount(pairs // len(contexts), minlength=len(known)).astype("<u4")
    context = pairs % len(contexts)
    # Parts are ranges of the hash, so each owns a stretch of the sorted words and of their pairs.
    ends = _ranges(known, parts)
    pair_ends = np.concatenate([[0], np.cumsum(per_word, dtype=np.int64)])[ends]
    # The documents travel with the rest, in a group of their own.
    out = [(-1 - block, block, doc_ids, [not x for x in learn], lengths.astype("<u4").tobytes(), _pack(word), None, None, None)]
    for i in range(parts):
        w, p = slice(ends[i], ends[i + 1]), slice(pair_ends[i], pair_ends[i + 1])
        if w.start < w.stop:
            named, place = np.unique(context[p], return_inverse=True)
            pairs_of = per_word[w].tobytes(), _steps(contexts[named], "<u8"), _steps(place), _pack(counts[p])
            out.append((i, block, None, None, _steps(known[w], "<u8"), *pairs_of))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _BLOCK)], schema=_BLOCK)


def _blocks(parts: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, rows, held = words.WordHashes(), [], 0
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            columns = batch.column("doc_id").to_pylist(), batch.column("learn").to_pylist(), words.text_bytes(batch.column("text"))
            for doc_id, learn, text in zip(*columns):
                rows.append((doc_id, learn, np.append(hashes.of(text), np.uint64(_END))))
                held += len(rows[-1][2])
                if held >= BLOCK_TOKENS:
                    yield _summarise(block, parts, rows)
                    rows, held, block = [], 0, block + 1
        if rows:
            yield _summarise(block, parts, rows)

    return blocks


class Part:
    """The words that one part owns, with the contexts that hold them.

    ``rows`` are the part's own (``owner`` below 0), then the sums for its contexts, by their owner.
    """

    def __init__(self, rows: list[dict]):
        self.row = {name: value for row in rows if row["owner"] < 0 for name, value in row.items() if value is not None}
        self.sums = [row for row in rows if row["owner"] >= 0]
        per_word = np.frombuffer(self.row["words"], "<u4")
        self.word, self.context = np.repeat(np.arange(len(per_word)), per_word), _from_steps(self.row["pairs"])
        self.count = _unpack(self.row["counts"], "<i8")
        self.word_count = np.bincount(self.word, weights=self.count).astype(np.int64)
        self.context_customers, self.context_tables = (np.frombuffer(b"".join(x[name] for x in self.sums), "<i8") for name in ("customers", "tables"))
        # At first, one table for each word of a context.
        seats = (self.row.get("seats"), self.count), (self.row.get("common"), self.word_count)
        self.tables, self.common = (np.minimum(count, 1) if kept is None else _unpack(kept, "<i8") for kept, count in seats)
        #: The tables that the sums for the contexts include.
        self.counted = self.tables

    def guests(self) -> np.ndarray:
        """Customers whom the tables of each word send to the common restaurant."""
        return np.bincount(self.word, weights=self.tables).astype(np.int64)

    def totals(self) -> list[float]:
        guests = self.guests()
        times = [(x == n).sum() for x in (self.count, guests) for n in (1, 2)]
        return [float(x) for x in (self.count.sum(), (self.word_count > 0).sum(), guests.sum(), self.common.sum(), *times)]

    def by_context(self, contexts: np.ndarray, ends: np.ndarray) -> list[dict]:
        """The part's customers and tables in each context, one row for each owner of contexts."""
        columns = {}
        for name, values in (("customers", self.count), ("tables", self.tables)):
            columns[name] = np.bincount(self.context, weights=values, minlength=len(contexts)).astype("<i8")
        bounds = [(i, a, b) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        return [
            {"part": self.row["part"], "owner": i, "contexts": _steps(contexts[a:b], "<u8")} | {name: x[a:b].tobytes() for name, x in columns.items()}
            for i, a, b in bounds
        ]


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables taken by ``customers`` of one word who arrive one after another.

    ``opening`` is the weight of a new table.  Late arrivals hardly change the odds, so they are
    seated several at a time, up to a sixteenth of those seated before.
    """
    tables = np.minimum(customers, 1)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        step = np.minimum(max(1, seated // 16), customers[active] - seated)
        taken = np.maximum(seated - discount * tables[active], 0)
        tables[active] += random.binomial(step, opening[active] / (opening[active] + taken))
        seated += max(1, seated // 16)
        active = active[customers[active] > seated]
    return tables


class Restaurants:
    """What all parts share: sizes of the common restaurant, and discounts."""

    def __init__(self, totals: list[float], discounts: tuple[float, float] | None = None):
        self.tokens, self.vocabulary, self.common, self.common_tables, *ones = totals
        # Words and pairs seen once, against those seen twice, tell how much to keep for new ones.
        share = lambda once, twice: min(max(once / (once + 2 * twice), 0.05), 0.95) if once else 0.5
        self.discounts = discounts or (share(*ones[:2]), share(*ones[2:]))
        self.new = (STRENGTH + self.discounts[1] * self.common_tables) / (self.vocabulary + 1)

    def passed(self, part: Part, without_own: bool = False) -> np.ndarray:
        """For each pair, the weight of a new table: what its context passes on, times the word's common probability.

        To reseat a pair, its own tables are taken out of both.
        """
        own, counted = (part.tables, part.counted) if without_own else (0, 0)
        guests = part.guests()[part.word] - own
        chance = (guests - self.discounts[1] * np.minimum(part.common[part.word], guests) + self.new) / (STRENGTH + self.common - own)
        return (STRENGTH + self.discounts[0] * (part.context_tables[part.context] - counted)) * chance

    def sweep(self, part: Part, random: np.random.Generator) -> None:
        """Reseat a part's words in all contexts, then the customers whom their tables send on."""
        part.tables = seat(part.count, self.passed(part, True), self.discounts[0], random)
        guests = part.guests()
        part.common = seat(guests, np.full(len(guests), self.new), self.discounts[1], random)

    def predict(self, part: Part) -> np.ndarray:
        """Probability of each pair's word in its context."""
        own = part.count - self.discounts[0] * part.tables
        return (own + self.passed(part)) / (STRENGTH + part.context_customers)[part.context]


#: Rows that no part owns: a part's own words, and a block's documents.
_WORDS, _DOCUMENTS = -2, -3
_SUMS = [("part", pa.int64()), ("owner", pa.int64()), ("contexts", pa.binary()), ("customers", pa.binary()), ("tables", pa.binary())]
_SUMS_SQL = "part long, owner long, contexts binary, customers binary, tables binary"
_ASKED = ("blocks", "sizes", "asked", "asked_words", "asked_pairs")
_MODEL = pa.schema(
    [*_SUMS, ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_()))]
    + [("totals", pa.list_(pa.float64())), ("blocks", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]
    + [(name, pa.binary()) for name in ("words", "pairs", "counts", "asked", "asked_words", "asked_pairs")]
)
_MODEL_SQL = (
    f"{_SUMS_SQL}, doc_ids array<long>, held_out array<boolean>, totals array<double>, blocks array<long>, sizes array<long>, "
    "words binary, pairs binary, counts binary, asked binary, asked_words binary, asked_pairs binary"
)
_SEATED = pa.schema([*_SUMS, ("totals", pa.list_(pa.float64())), ("seats", pa.binary()), ("common", pa.binary())])
_SEATED_SQL = f"{_SUMS_SQL}, totals array<double>, seats binary, common binary"


def _gather(parts: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join what all blocks ask of a part to one row, and tell the owners of its contexts what it has there."""
        for group in consecutive(batches, ["part"]):
            if group.column("part")[0].as_py() < 0:
                documents = group.select(["part", "doc_ids", "held_out", "words", "pairs"]).to_pylist()
                yield pa.RecordBatch.from_pylist([row | {"owner": _DOCUMENTS} for row in documents], schema=_MODEL)
                continue
            joined = lambda name, kind: np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
            hashes = lambda name: np.concatenate([_from_steps(x, "<u8") for x in group.column(name).to_pylist()])
            words, word = np.unique(hashes("words"), return_inverse=True)
            contexts, name = np.unique(hashes("contexts"), return_inverse=True)
            starts = np.cumsum([0, *(len(x) // 8 for x in group.column("contexts").to_pylist())])
            context = name[np.concatenate([_from_steps(x) + start for x, start in zip(group.column("places").to_pylist(), starts)])]
            counts = np.concatenate([_unpack(x) for x in group.column("counts").to_pylist()])
            per_word = joined("pairs", "<u4")
            pairs, asked = np.unique(np.repeat(word, per_word) * len(contexts) + context, return_inverse=True)
            row = {
                "part": group.column("part")[0].as_py(), "owner": _WORDS, "blocks": group.column("block").to_pylist(),
                "sizes": [len(x) // 8 for x in group.column("words").to_pylist()],
                "words": np.bincount(pairs // len(contexts), minlength=len(words)).astype("<u4").tobytes(), "pairs": _steps(pairs % len(contexts)),
                "counts": _pack(np.bincount(asked, weights=counts), "<i8"),
                "asked": _steps(asked), "asked_words": _steps(word), "asked_pairs": per_word.tobytes(),
            }
            part = Part([row])
            rows = [row | {"totals": part.totals()}, *part.by_context(contexts, _ranges(contexts, -(-parts // _PARTS_PER_OWNER)))]
            yield pa.RecordBatch.from_pylist(rows, schema=_MODEL)

    return gather


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """To each part, the customers and tables that all parts have in the contexts it named, and short names for these."""
    for group in consecutive(batches, ["owner"]):
        joined = lambda name, kind: np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
        contexts = np.concatenate([_from_steps(x, "<u8") for x in group.column("contexts").to_pylist()])
        _, place = np.unique(contexts, return_inverse=True)
        sums = [np.bincount(place, weights=joined(name, "<i8")).astype("<i8")[place] for name in ("customers", "tables")]
        ends = np.cumsum([0, *(len(x) // 8 for x in group.column("contexts").to_pylist())])
        cut = [[x[a:b].tobytes() for a, b in zip(ends, ends[1:])] for x in sums]
        cut.insert(0, [_steps(place[a:b], "<u8") for a, b in zip(ends, ends[1:])])
        columns = [group.column("part").to_pylist(), group.column("owner").to_pylist(), *cut]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, _SUMS)], schema=pa.schema(_SUMS))


def _reseat(restaurants: Restaurants):
    def reseat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each part's tables after its first sweeps, and what its contexts have then."""
        for group in consecutive(batches, ["part"]):
            part = Part(group.to_pylist())
            random = np.random.default_rng([part.row["part"], 0])
            for _ in range(SWEEPS):
                restaurants.sweep(part, random)
            row = {"part": part.row["part"], "owner": -1, "totals": part.totals()}
            row |= {"seats": _pack(part.tables, "<i8"), "common": _pack(part.common, "<i8")}
            contexts = [_from_steps(x["contexts"], "<u8") for x in part.sums]
            ends = np.zeros(part.sums[-1]["owner"] + 2, np.int64)
            ends[[x["owner"] + 1 for x in part.sums]] = [len(x) for x in contexts]
            yield pa.RecordBatch.from_pylist([row, *part.by_context(np.concatenate(contexts), np.cumsum(ends))], schema=_SEATED)

    return reseat


def _answers(restaurants: Restaurants):
    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """To each block, the probability of every pair it asked for, and how often each of its words was learned."""
        for group in consecutive(batches, ["part"]):
            part = Part(group.to_pylist())
            row, random = part.row, np.random.default_rng([part.row["part"], 1])
            chance = restaurants.predict(part)
            for _ in range(SAMPLES - 1):
                restaurants.sweep(part, random)
                chance += restaurants.predict(part)
            scores = np.round(np.log10(chance / SAMPLES) * -_SCORE_UNITS).astype("<u2")[_from_steps(row["asked"])]
            known = part.word_count.astype("<u4")[_from_steps(row["asked_words"])]
            per_word = np.frombuffer(row["asked_pairs"], "<u4")
            ends = np.concatenate([[0], np.cumsum(row["sizes"])]).astype(int)
            pair_ends = np.concatenate([[0], np.cumsum(per_word, dtype=np.int64)])[ends]
            for i, block in enumerate(row["blocks"]):
                w, p = slice(ends[i], ends[i + 1]), slice(pair_ends[i], pair_ends[i + 1])
                out = (row["part"], block, None, None, known[w].tobytes(), None, scores[p].tobytes(), None, None)
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(out, _BLOCK)], schema=_BLOCK)

    return answers


_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _scores(tokens: int, vocabulary: int):
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum up the answers over the tokens of each of a block's documents."""
        for group in consecutive(batches, ["block"]):
            first, answers = group.slice(0, 1).to_pylist()[0], group.slice(1)
            joined = lambda name, kind: np.frombuffer(b"".join(answers.column(name).to_pylist()), kind)
            lengths, word = np.frombuffer(first["words"], "<u4").astype(np.int64), _unpack(first["pairs"]).astype(np.int64)
            known = joined("words", "<u4")
            pair, known = _pairs(word, lengths, len(known))[1], known[word].astype(float)
            starts = np.cumsum(lengths) - lengths
            base = np.log10((known + 1) / (tokens + vocabulary + 1))
            columns = [
                pa.array(first["doc_ids"], pa.int64()), pa.array(first["held_out"], pa.bool_()), pa.array(lengths),
                pa.array(np.add.reduceat((known > 0).astype(np.int64), starts)), pa.array(np.full(len(lengths), tokens)),
                pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(joined("contexts", "<u2")[pair] / -_SCORE_UNITS, starts)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in _SCORED.split(", ")])

    return scores


def _sum_totals(parts: DataFrame) -> list[float]:
    """The totals of all parts, a few numbers each."""
    rows = parts.where("owner < 0").select(F.posexplode("totals").alias("place", "value"))
    return [row["value"] for row in rows.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()]


def _with_sums(own: DataFrame, told: DataFrame) -> DataFrame:
    """The parts' own rows, and the sums over what they ``told`` the owners of their contexts."""
    told = told.where("owner >= 0").select(*(name for name, _ in _SUMS))
    return own.unionByName(by_group(told, ["owner"], _add, _SUMS_SQL, ("part",)), allowMissingColumns=True)


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text by a model learned from the documents for which ``learn`` is true.

    ``docs`` has ``doc_id`` (integer) and ``text`` (null: empty).  A document's tokens are its words,
    with A-Z in lower case, and one end.  Returns one row per input row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that were learned), ``train_tokens``, ``base_score`` (log10
    probability under add-one smoothed word counts) and ``score`` (under this model).  A word that was
    never learned counts as one unknown word in both.  Repeated rows are learned as often.
    """
    # A part's row is as large as many documents.
    spark = prepare(docs.sparkSession, 16)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    # More parts than tasks at once keep each of them small.
    parts = 2 * shuffle_partitions(spark)
    # What the blocks send is written once, by their receivers.
    model = store(by_group(docs.mapInArrow(releasing(_blocks(parts)), _BLOCK_SQL), ["part"], _gather(parts), _MODEL_SQL, ("block",)), "model")
    first = _sum_totals(model)
    if not first:
        return spark.createDataFrame([], _SCORED)
    own, start = model.where(F.col("owner") == _WORDS).drop("totals", "doc_ids", "held_out"), Restaurants(first)
    seated = store(by_group(_with_sums(own.drop(*_ASKED), model), ["part"], _reseat(start), _SEATED_SQL, ("owner",)), "seated")
    after = Restaurants(_sum_totals(seated), start.discounts)
    own = own.unionByName(seated.where("owner < 0").drop("totals"), allowMissingColumns=True)
    answers = by_group(_with_sums(own, seated), ["part"], _answers(after), _BLOCK_SQL, ("owner",))
    documents = model.where(F.col("owner") == _DOCUMENTS).withColumn("block", -1 - F.col("part"))
    rows = documents.select("part", "block", "doc_ids", "held_out", "words", "pairs").unionByName(answers, allowMissingColumns=True)
    return by_group(rows, ["block"], _scores(int(after.tokens), int(after.vocabulary)), _SCORED, ("part",))
