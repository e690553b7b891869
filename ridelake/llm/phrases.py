"""Word pairs and triples that belong together, counted on a dictionary of a corpus's repeated chunks.

A corpus repeats itself, so its phrases are not counted where they stand. Pieces of text are cut
into chunks at places that depend on the words there alone, so that equal passages give equal
chunks wherever they begin. Phrases are counted in each distinct chunk once, times its frequency.
A chunk goes on into the next one by as many words as a phrase needs, but counts only phrases that
begin before that; so each occurrence is counted once.

Most phrases are rare, and none is frequent unless its parts are. So phrases are counted by rising
length, each length only where the one before it was frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

from ridelake.llm.links import saved
from ridelake.llm.words import Words, slices
from ridelake.plans.workspace import new_work_folder

#: A place between words starts a chunk with this chance, so chunks have so many words on average
#: where pieces are long enough.
CHUNK_WORDS = 32

#: Places of a sieve, as a power of two: 16 MB, whatever the size of the corpus.
SIEVE_BITS = 27

#: Bytes of text, or of chunks, that are taken apart at a time.
RUN_BYTES = 1_000_000

# A-Z become a-z; signs that end a piece become line feeds. 0x0A to 0x0D end one too.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?")] = 10


def _plain(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    data = _PLAIN[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
    return pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(data), offset=texts.offset)


def _spans(words: Words) -> Callable[[np.ndarray, np.ndarray], pa.Array]:
    """A function that gives the words start to end of one text, joined by one space, for many spans."""
    joined = words.joined(np.ones(len(words), bool)).cast(pa.large_string())
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)
    size = words.end - words.start
    gap = np.ones(len(words), np.int64)
    gap[words.first[1:][words.counts > 0] - 1] = 0
    at = np.cumsum(size + gap) - size - gap

    def text(start: np.ndarray, end: np.ndarray) -> pa.Array:
        begin, length = at[start], at[end - 1] + size[end - 1] - at[start]
        offsets = np.concatenate([[0], np.cumsum(length)])
        index = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], length)
        return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[index])).cast(pa.string())

    return text


def _summed(columns: dict[str, pa.Array]) -> Iterator[pa.RecordBatch]:
    """The rows with `n` summed over equal ones, so that a task sends each only once per run."""
    keys = [c for c in columns if c != "n"]
    yield from pa.table(columns).group_by(keys).aggregate([("n", "sum")]).rename_columns([*keys, "n"]).to_batches()


def _chunked(longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    overlap = longest - 1

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch["text"], size=RUN_BYTES):
                words = Words(_plain(texts))
                if not len(words):
                    continue
                ended = np.concatenate([[0], np.cumsum((words.data >= 10) & (words.data <= 13))])[words.start]
                text = np.repeat(np.arange(len(texts)), words.counts)
                first = np.concatenate([[True], (np.diff(ended) > 0) | (np.diff(text) > 0)])
                piece = np.cumsum(first)
                at = np.flatnonzero(piece[: len(words) - overlap + 1] == piece[overlap - 1 :])
                cuts = words.spans(words.hashes(), at, at + overlap) % np.uint64(CHUNK_WORDS) == 0
                first[at[cuts]] = True
                start = np.flatnonzero(first)
                after = np.append(start[1:], len(words))
                ends = np.append(piece[start[1:]] != piece[start[:-1]], True)
                yield from _summed({
                    "part": batch["part"].slice(row, len(texts)).take(pa.array(text[start])),
                    "ends": pa.array(ends),
                    "chunk": _spans(words)(start, np.where(ends, after, after + overlap)),
                    "n": pa.array(np.ones(len(start), np.int64)),
                })

    return chunks


def _counted(size: int, longest: int, sieve: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunks in slices(batch["chunk"], size=RUN_BYTES):
                same = batch.slice(row, len(chunks))
                words, n = Words(chunks), same["n"].to_numpy()
                own = words.first[1:] - np.where(same["ends"].to_numpy(zero_copy_only=False), 0, longest - 1)
                chunk = np.repeat(np.arange(len(chunks)), words.counts)
                begins = np.flatnonzero(np.arange(len(words)) < own[chunk])
                at = begins[begins + size <= words.first[1:][chunk[begins]]]
                if sieve is not None:
                    bits, hashes = np.frombuffer(sieve.value, np.uint8), words.hashes()
                    for part in (0, 1):  # the phrase without its last word, and without its first
                        at = at[_held(bits, _places(words.spans(hashes, at + part, at + part + size - 1)))]
                if len(at):
                    yield from _summed({"part": same["part"].take(pa.array(chunk[at])), "phrase": _spans(words)(at, at + size), "n": pa.array(n[chunk[at]])})
                if size == 1 and len(begins):  # the empty phrase stands for all words
                    yield from _summed({"part": same["part"].take(pa.array(chunk[begins])), "phrase": pa.array([""] * len(begins), pa.string()), "n": pa.array(n[chunk[begins]])})

    return phrases


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)


def _held(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _sieve(phrases: DataFrame) -> Broadcast:
    """A bit for each place that a phrase hashes to. It lets every such phrase pass, and few others
    until there are many more phrases than places; it only saves work, so counts stay exact."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["phrase"])
            found = _places(words.spans(words.hashes(), words.first[:-1], words.first[1:])[words.counts > 0])
            yield pa.RecordBatch.from_pydict({"place": pa.array(found, pa.int64())})

    marked = phrases.select("phrase").mapInArrow(places, "place bigint").groupBy(F.expr("place div 32768").alias("block"))
    blocks = marked.agg(F.bitmap_construct_agg(F.expr("place % 32768")).alias("bits")).collect()  # 4,096 of 4 KB at most
    bits = np.zeros((1 << SIEVE_BITS - 15, 4096), np.uint8)
    for block in blocks:
        bits[block["block"]] = np.frombuffer(block["bits"], np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bits.tobytes())


def frequent_phrases(docs: DataFrame, part: str, text: str, longest: int, least: int) -> DataFrame:
    """(part, phrase, n) of every run of up to `longest` words that occurs at least `least` times within
    pieces of text, and, as the empty phrase, how many words each part has."""
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("und")).alias("part"), F.col(f"`{text}`").alias("text"))
    chunks = rows.mapInArrow(_chunked(longest), "part string, ends boolean, chunk string, n bigint")
    folder = new_work_folder(spark, "phrases")
    chunks.groupBy("part", "ends", "chunk").agg(F.sum("n").alias("n")).write.option("compression", "zstd").parquet(folder)
    dictionary, found, sieve = spark.read.parquet(folder), [], None
    for size in range(1, longest + 1):
        counts = dictionary.mapInArrow(_counted(size, longest, sieve), "part string, phrase string, n bigint").groupBy("part", "phrase").agg(F.sum("n").alias("n"))
        found.append(saved(counts.where((F.col("n") >= least) | (F.col("phrase") == ""))))
        sieve = _sieve(found[-1]) if size < longest else None
    return reduce(DataFrame.unionByName, found)


def association(a: Column, l: Column, r: Column) -> Column:
    """floor(1,000,000 a² / (l r)) for counts below 10**13, exact beyond 64 bits."""
    a, l, r = (c.cast("decimal(13,0)") for c in (a, l, r))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def mine_phrases(
    docs: DataFrame, part: str = "lang", text: str = "text", longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The `top` phrases of 2 to `longest` words of each part of a corpus whose words attract each other most.

    Texts are read in lower case (A-Z) and cut into pieces at . , ; : ! ? and line ends; a phrase
    lies within a piece. Candidates occur at least `least` times. A candidate's score compares its count
    `a` with those of the two parts it can be cut into (`l` and `r`); its weakest cut counts, the
    first of equal ones. One that lies in a longer candidate with at least `covered_percent` of its count
    is left out.

    Returns `part`, `rank`, `phrase`, `a`, `l`, `r`, `n` (all words of the part) and `score`, by falling score and
    count, then by phrase. Every occurrence in every text counts, repeated rows included. A null or
    empty text has no words; a null part is `und`. Without candidates there are no rows.
    """
    if longest < 2:
        raise ValueError("a phrase has two words at least")
    counts = frequent_phrases(docs, part, text, longest, least)  # all parts of a candidate are among them
    words = F.size(F.split("phrase", " "))
    candidates = counts.withColumn("words", words).where("words > 1").withColumnRenamed("n", "a")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
    cuts = cuts.join(counts.toDF("part", "left", "l"), ["part", "left"]).join(counts.toDF("part", "right", "r"), ["part", "right"])
    weakest = F.min(F.struct(association(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("part", "phrase", "a").agg(weakest).select("part", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))")
    inside = candidates.where("words > 2").select("part", F.explode(inner).alias("phrase"), "a").groupBy("part", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(inside, ["part", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("part").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("part", "n")
    return best.join(totals, "part").select("part", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
